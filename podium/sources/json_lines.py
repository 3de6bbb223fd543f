"""The event log in JSON Lines format, one event per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.sources.store import FileFormat
from podium.sources.tables import SCHEMAS

JSON_LINES = FileFormat(
    "json",
    {
        # Spark's default timestamp format only has millisecond precision.
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        # Gzip files are not splittable (one task reads each), so cap their size.
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": "250000",
    },
)


def stream_event_files(
    spark: SparkSession, input_dir: str, **options: str
) -> DataFrame:
    """Stream events from files arriving under ``input_dir``. Timestamps without a zone are UTC.

    ``bad_line`` holds the raw text of a record that does not match the schema, otherwise null.
    """
    reader = spark.readStream.schema(f"{SCHEMAS['game_events']}, bad_line string")
    return reader.options(
        columnNameOfCorruptRecord="bad_line",
        timeZone="UTC",
        recursiveFileLookup=True,
        **options,
    ).json(input_dir)
