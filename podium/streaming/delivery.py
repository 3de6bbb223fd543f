"""Streaming jobs for event deduplication and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.times import utc_date
from podium.operators.columns import union_batches
from podium.operators.eligibility import (
    distinct_ids,
    filter_eligible_accounts,
    with_verdict,
)
from podium.operators.joins import SaltedRows
from podium.operators.merges import init_accounts_table
from podium.operators.metrics import contest_events
from podium.operators.scoring import metric_sums
from podium.sources.scratch import pin, unique_scratch_path
from podium.sources.tables import Tables
from podium.streaming.job import StreamJob
from podium.streaming.replay import replay


class DedupStream(StreamJob):
    """Appends each ``event_id`` to a deduplicated log once, however late a duplicate arrives.

    Batches are checked against the log itself, which avoids unbounded streaming state. The log is
    partitioned by received date, which duplicates share, so a batch reads only its own dates. IDs
    are assigned on receipt, so Parquet statistics can skip data outside the batch's ID range.
    """

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        log = self._event_table("clean_log", "received_on")
        keys = ("received_on", "event_id")
        events = batch_df.withColumns(
            {"received_on": utc_date("received_at"), "new": F.lit(True)}
        )
        id_ranges = events.groupBy("received_on").agg(
            F.min("event_id"), F.max("event_id")
        )
        if log.exists() and (days := id_ranges.collect()):
            seen = [
                log.read([day]).filter(F.col("event_id").between(*ids))
                for day, *ids in days
            ]
            existing_keys = union_batches(seen).select(*keys, F.lit(False).alias("new"))
            events = events.unionByName(existing_keys, allowMissingColumns=True)
        # A single shuffle co-locates duplicates and clusters each date into a few files.
        is_first = F.lag("new").over(Window.partitionBy(*keys).orderBy("new")).isNull()
        flagged = events.repartitionByRange(*keys).withColumn("is_first", is_first)
        log.append(flagged.filter("new AND is_first").drop("new", "is_first"), batch_id)

    def result(self) -> DataFrame:
        return self._event_table("clean_log", "received_on").read().drop("received_on")


class RoutingStream(StreamJob):
    """Appends each scored contest event to the partition of the first matching route:
    ``faulty``, ``no_user``, ``ineligible``, ``denied`` or ``kept``.

    Accounts are copied once into a keyed table so that each batch looks up only its own players.
    """

    def __init__(
        self, tables: Tables, folder: str, contest: Contest = MAIN_CONTEST
    ) -> None:
        super().__init__(tables.spark, folder, contest)
        self.tables = tables

    def prepare(self, stream: DataFrame) -> DataFrame:
        metrics = contest_events(stream, self.contest)
        return metrics.select(*stream.columns, "purple", "legendaries", "fault")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events = pin(batch_df)
        accounts = self._keyed_table("accounts", "user_id")
        init_accounts_table(accounts, self.tables.accounts)
        eligible = filter_eligible_accounts(accounts.matching(events), self.contest)
        players = with_verdict(distinct_ids(events), eligible, self.tables.deny_list)
        route = (
            F.when(F.col("fault").isNotNull(), "faulty")
            .when(F.col("user_id").isNull(), "no_user")
            .otherwise(F.col("verdict"))
        )
        joined = SaltedRows(events, "user_id").join(
            players.select("user_id", "verdict"), "left"
        )
        routed = joined.select(*batch_df.columns, route.alias("route"))
        self._table("routed", partition_by="route").append(routed, batch_id)

    def result(self) -> DataFrame:
        return self._table("routed").read()


def stream_event_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the event log through `DedupStream` and return the deduplicated events."""
    job = DedupStream(spark, output_dir or unique_scratch_path(spark, "dedup"))
    return replay(job, Tables(spark, data_dir), "game_events")


def stream_event_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the event log through `RoutingStream` and return totals per route and event name."""
    tables = Tables(spark, data_dir)
    job = RoutingStream(tables, output_dir or unique_scratch_path(spark, "routing"))
    return (
        replay(job, tables, "game_events")
        .groupBy("route", "event_name")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("players"),
            *metric_sums(),
        )
    )
