"""Replay stored tables through a streaming job for backfills or testing on historical data."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import using_settings
from podium.sources.files import Folder
from podium.sources.scratch import unique_scratch_path
from podium.sources.tables import Tables
from podium.streaming.job import StreamJob, read_stream

# The column that determines each table's replay order.
ARRIVAL_ORDER = {
    "game_events": "received_at",
    "account_changes": "change_id",
    "site_files": "file_id",
}

# Each batch is written as one file per core for parallel reads. This minimum avoids small files.
_MIN_ROWS_PER_FILE = 25_000

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Threads share session settings, and a write fails if this setting is reset after planning.
_MAX_WRITERS_LOCK = Lock()


def replay(
    job: StreamJob, tables: Tables, *table_names: str, batches: int = 3
) -> DataFrame:
    """Replay the named tables unchanged through a new job in roughly equal-sized batches.

    The job is stopped after each batch and restarted from its checkpoint for the next one.
    """
    if not Folder(job.spark, job.folder).is_empty():
        raise FileExistsError(
            f"{job.folder} is in use, and a replay would count its rows twice"
        )
    staging = Folder(job.spark, unique_scratch_path(job.spark, "replay"))
    for name in table_names:
        _write_batches(
            tables.read(name), ARRIVAL_ORDER[name], batches, f"{staging.path}/{name}"
        )
        staging.make(f"inbox/{name}")

    streams = [
        read_stream(job.spark, name, f"{staging.path}/inbox/{name}")
        for name in table_names
    ]
    for batch_id in range(batches):
        for name in table_names:
            if staging.exists(f"{name}/batch={batch_id}"):
                staging.move(f"{name}/batch={batch_id}", f"inbox/{name}/{batch_id}")
        job.start(*streams).awaitTermination()
    return job.result()


def _write_batches(df: DataFrame, order_col: str, num_batches: int, path: str) -> None:
    sort_key = F.col(order_col).cast("double")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    num_rows, bounds = df.agg(
        F.count("*"), F.percentile_approx(sort_key, quantiles, 100)
    ).first()
    if num_rows == 0:
        # Write one empty file so that the job still creates its tables.
        df.write.parquet(f"{path}/batch=0")
        return
    batch_id = sum(((sort_key > bound).cast("int") for bound in bounds[:-1]), F.lit(0))
    num_files = num_batches * df.sparkSession.sparkContext.defaultParallelism
    writer = df.withColumn("batch", batch_id).write.partitionBy("batch")
    writer = writer.option(
        "maxRecordsPerFile", max(num_rows // num_files, _MIN_ROWS_PER_FILE)
    )
    # Keep one file writer open per batch. Otherwise each task sorts its entire input first.
    with _MAX_WRITERS_LOCK, using_settings(
        df.sparkSession, {_MAX_WRITERS_KEY: str(num_batches + 1)}
    ):
        writer.parquet(path, compression="zstd")
