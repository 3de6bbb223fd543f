"""Streaming jobs for per-player activity: reward burst detection and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.numbers import coalesce_zero
from podium.functions.times import MINUTE, period_index, period_start
from podium.operators.metrics import filter_attributable_events, filter_event_names
from podium.operators.sessions import (
    SESSION_GAP,
    merge_sessions,
    build_partial_sessions,
)
from podium.sources.scratch import pin, unique_scratch_path
from podium.sources.tables import Tables
from podium.streaming.job import StreamJob
from podium.streaming.replay import replay


class BurstAlertStream(StreamJob):
    """Maintains an alert for each player and sliding window with at least ``min_rewards`` rewards.

    Rewards are stored as counts per player and minute. Each micro-batch recomputes only the
    windows that overlap its time range for each player.
    """

    span_minutes = 5
    min_rewards = 20

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        rewards_df = filter_attributable_events(
            filter_event_names(stream_df, self.contest.events.reward_events)
        )
        return rewards_df.select(
            "user_id", period_index("created_at", MINUTE).alias("minute")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        minutes_table = self._table("minutes")
        counts_df = pin(
            batch_df.groupBy("user_id", "minute").agg(F.count("*").alias("rewards"))
        )
        minutes_table.append(counts_df, batch_id)

        max_offset = self.span_minutes - 1
        minute = F.col("minute")
        affected_ranges_df = counts_df.groupBy("user_id").agg(
            (F.min(minute) - max_offset).alias("first_span"),
            F.max(minute).alias("last_span"),
        )
        first_window = F.greatest(minute - max_offset, "first_span")
        last_window = F.least(minute, "last_span")
        min_minute, max_minute = counts_df.agg(
            coalesce_zero(F.min(minute)), coalesce_zero(F.max(minute))
        ).first()
        alerts_df = (
            minutes_table.read()
            .filter(minute.between(min_minute - max_offset, max_minute + max_offset))
            .join(affected_ranges_df, "user_id")
            .filter(first_window <= last_window)
            .withColumn("span", F.explode(F.sequence(first_window, last_window)))
            .groupBy("user_id", period_start(F.col("span"), MINUTE).alias("span_start"))
            .agg(F.sum("rewards").alias("rewards"))
            .filter(F.col("rewards") >= self.min_rewards)
        )
        self._keyed_table("alerts", "user_id", "span_start").upsert(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self._keyed_table("alerts", "user_id", "span_start").read()


class SessionStream(StreamJob):
    """Maintains play sessions. Late events extend or merge stored sessions, replacing them."""

    gap = SESSION_GAP

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_attributable_events(stream_df).select("user_id", "created_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._keyed_table("sessions", "user_id", "first_at")
        if table.has_batch(batch_id):
            return
        partials_df = pin(build_partial_sessions(batch_df, gap=self.gap))
        bounds = (
            coalesce_zero(F.unix_micros(ts))
            for ts in (F.min("first_at"), F.max("last_at"))
        )
        min_ts, max_ts = (
            F.timestamp_micros(F.lit(micros))
            for micros in partials_df.agg(*bounds).first()
        )
        # Sessions only grow, so if any version of a row passes this filter, the latest one does.
        within_lower_bound = F.col("last_at").isNull() | (
            F.col("last_at") >= min_ts - self.gap
        )
        overlaps_batch = within_lower_bound & (F.col("first_at") <= max_ts + self.gap)
        stored_df = pin(table.matching(partials_df, ["user_id"], overlaps_batch))
        combined_df = stored_df.withColumn("news", F.lit(0)).unionByName(
            partials_df.withColumn("news", F.lit(1))
        )
        sessions_df = pin(merge_sessions(combined_df, ["news"], self.gap))
        table.upsert(
            sessions_df.filter("news > 0").select(*partials_df.columns),
            batch_id,
            delete=stored_df.join(sessions_df, ["user_id", "first_at"], "left_anti"),
        )

    def result(self) -> DataFrame:
        sessions_df = self._keyed_table("sessions", "user_id", "first_at").read()
        return sessions_df.withColumnRenamed("events", "event_rows")


def stream_burst_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the event log through `BurstAlertStream` and return all alerts."""
    job = BurstAlertStream(
        spark, output_dir or unique_scratch_path(spark, "burst-alerts")
    )
    return replay(job, Tables(spark, data_dir), "game_events")


def stream_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the event log through `SessionStream` and return all sessions, including open ones."""
    job = SessionStream(
        spark, output_dir or unique_scratch_path(spark, "live-sessions")
    )
    return replay(job, Tables(spark, data_dir), "game_events")
