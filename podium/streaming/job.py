"""Shared streaming infrastructure: file source, checkpointing and exactly-once output."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.payload import allow_duplicate_json_keys
from podium.sources.store import ZSTD_PARQUET, KeyedTable, StoredTable
from podium.sources.tables import SCHEMAS

# Per-player state does not fit on the JVM heap. Explicit session settings take precedence.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, table: str, inbox: str, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox`` using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(inbox)


class StreamJob(ABC):
    """Base class for streaming jobs whose micro-batches update tables under one directory.

    On restart, Spark retries the last batch with the same batch ID. Each table records the IDs it
    has committed, so no rows are lost or duplicated regardless of where the job was interrupted.

    A job deletes files it wrote once none of a table's last ``keep_versions`` versions references
    them, so storage grows with table size rather than with running time.
    """

    output_mode = "append"
    keep_versions = 100

    def __init__(
        self, spark: SparkSession, folder: str, contest: Contest = MAIN_CONTEST
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.contest = contest
        # Cache table instances, because only the instance that wrote a directory may delete it.
        self._opened: dict[str, StoredTable | KeyedTable] = {}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``. If omitted, process all available input and stop."""
        allow_duplicate_json_keys(self.spark)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
        )
        with _using_default_settings(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return writer.start()

    def _table(self, name: str, partition_by: str | None = None) -> StoredTable:
        return self._open(StoredTable, name, partition_by=partition_by)

    def _event_table(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Open an event table using Zstandard, as payloads benefit from stronger compression."""
        return self._open(
            StoredTable, name, file_format=ZSTD_PARQUET, partition_by=partition_by
        )

    def _keyed_table(self, name: str, *keys: str) -> KeyedTable:
        return self._open(KeyedTable, name, keys=keys)

    def _open[Table](
        self, table_cls: type[Table], name: str, **options: object
    ) -> Table:
        if name not in self._opened:
            path = f"{self.folder}/{name}"
            self._opened[name] = table_cls(
                self.spark, path, keep_versions=self.keep_versions, **options
            )
        return self._opened[name]


class StreamAggregationJob(StreamJob):
    """A streaming aggregation that upserts only the groups changed by each batch."""

    output_mode = "update"
    keys: tuple[str, ...]

    @property
    def totals(self) -> KeyedTable:
        return self._keyed_table("totals", *self.keys)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        totals = self.totals
        if totals.has_batch(batch_id):
            # A retried batch must still be evaluated for Spark to commit its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            totals.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


@contextmanager
def _using_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. A query keeps its startup settings."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
