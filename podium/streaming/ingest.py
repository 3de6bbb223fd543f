"""Exactly-once ingestion of raw event files into a validated event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.numbers import coalesce_zero
from podium.functions.times import utc_date
from podium.operators.metrics import with_metrics
from podium.sources.json_lines import JSON_LINES, stream_event_files
from podium.sources.scratch import unique_scratch_path, workspace
from podium.sources.store import StoredTable
from podium.sources.tables import Tables
from podium.streaming.job import StreamJob

# Load and commit a backlog 512 GB at a time to limit the work lost if the job is interrupted.
_BATCH_BYTES = str(512 * 2**30)


class EventIngest(StreamJob):
    """Appends valid events to a date-partitioned table and invalid events to a quarantine table.

    Quarantined rows keep their values, with the first failed check recorded in ``status``.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        status = (
            F.when(F.col("bad_line").isNotNull(), "bad_line")
            .when(F.col("user_id").isNull(), "no_user")
            .when(F.col("created_at").isNull(), "no_time")
            .when(F.col("event_name").isNull(), "no_name")
            .otherwise(F.coalesce("fault", F.lit("ok")))
        )
        return with_metrics(stream, self.contest).select(
            *stream.columns,
            status.alias("status"),
            utc_date("created_at").alias("event_date"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        event_cols = batch_df.drop("bad_line", "status", "event_date").columns
        is_valid = F.col("status") == "ok"
        day = F.when(is_valid, F.col("event_date"))
        reason = F.when(~is_valid, F.col("status"))
        by_day = (
            # Near-constant columns compress best in a shuffle when they come first in the row.
            batch_df.select(
                day.alias("day"), "bad_line", reason.alias("status"), *event_cols
            )
            # Rebalance to write few files per day while splitting skewed days.
            .hint("rebalance", "day").withColumn("event_date", utc_date("created_at"))
        )
        # Stage the batch once next to the tables, then commit its partition directories to them.
        # Invalid rows have a null day, so they land in a separate partition.
        with workspace(
            batch_df.sparkSession, "ingest-batch", under=self.folder
        ) as staging:
            staged_df = staging.stage(by_day, partition_by="day")
            partitions = staging.partitions(staged_df)
            null_partition = {None: partitions.pop(None)} if None in partitions else {}
            valid_df = staged_df.filter("day IS NOT NULL").select(
                *event_cols, "event_date"
            )
            invalid_df = staged_df.filter("day IS NULL").select(*batch_df.columns)
            self._event_table("events", "event_date").append(
                valid_df, batch_id, staged=partitions
            )
            self._event_table("quarantine").append(
                invalid_df, batch_id, staged=null_partition
            )

    def result(self) -> DataFrame:
        return self._event_table("events", "event_date").read()

    def quarantine(self) -> DataFrame:
        return self._event_table("quarantine").read()


def event_log_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest new JSON Lines files from ``inbox`` and count both outputs by date and status.

    If ``inbox`` is omitted, first export the log in ``data_dir`` as JSON Lines, once per output.
    """
    job = EventIngest(spark, output_dir or unique_scratch_path(spark, "ingest"))
    if inbox is None:
        raw_table = StoredTable(spark, f"{job.folder}/event_files", JSON_LINES)
        raw_table.append(Tables(spark, data_dir).events, batch=0)
        [inbox] = raw_table.folders()
    job.start(
        stream_event_files(spark, inbox, maxBytesPerTrigger=_BATCH_BYTES)
    ).awaitTermination()
    valid_df = job.result().withColumn("status", F.lit("ok"))
    return (
        valid_df.unionByName(job.quarantine().drop("bad_line"))
        .groupBy("event_date", "status")
        .agg(
            F.count("*").alias("event_rows"),
            F.count_distinct("event_id").alias("event_ids"),
            coalesce_zero(F.sum(F.octet_length("payload"))).alias("payload_bytes"),
        )
    )
