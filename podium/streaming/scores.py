"""Streaming jobs for live scores, hourly activity and score milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.times import HOUR, period_index, period_start
from podium.operators.metrics import counted_events, scored_events
from podium.operators.scoring import (
    SCORE_COLUMNS,
    metric_sums,
    compute_running_scores,
    with_score,
)
from podium.sources.scratch import pin, unique_scratch_path
from podium.sources.tables import Tables
from podium.streaming.job import StreamJob, StreamAggregationJob
from podium.streaming.replay import replay


class ScoreStream(StreamAggregationJob):
    """Incrementally updates each player's contest score."""

    keys = ("user_id",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        totals = (
            counted_events(stream, self.contest)
            .groupBy("user_id")
            .agg(
                *metric_sums(),
                F.count("*").alias("events"),
                F.max("created_at").alias("last_event_at"),
            )
        )
        scores = with_score(totals, self.contest.bonus_rate)
        return scores.select(*SCORE_COLUMNS, "events", "last_event_at")


class HourlyActivityStream(StreamAggregationJob):
    """Aggregates events, faults and earnings by hour and event name, including late events."""

    keys = ("hour_start", "event_name")

    def prepare(self, stream: DataFrame) -> DataFrame:
        metrics = scored_events(stream.filter("created_at IS NOT NULL"), self.contest)
        earned = {
            name: F.when(F.col("counted"), F.col(name))
            for name in ("purple", "legendaries")
        }
        hour_start = period_start(period_index("created_at", HOUR), HOUR).alias(
            "hour_start"
        )
        return (
            metrics.withColumns(earned)
            .groupBy(hour_start, "event_name")
            .agg(
                F.count("*").alias("events"),
                F.count("fault").alias("faulty"),
                *metric_sums(),
            )
        )


class MilestoneStream(StreamJob):
    """Records, exactly once, the event at which a player's running score first reaches a milestone.

    Events are applied in ``received_at``, ``event_id`` order, and batches must arrive in that
    order too. The running score is distributed across tasks, even for a single player.
    """

    milestones = (100, 1_000, 10_000)
    order = ("received_at", "event_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = counted_events(stream, self.contest)
        return events.select("user_id", *self.order, "purple", "legendaries")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        players = self._keyed_table("players", "user_id")
        if players.has_batch(batch_id):
            return
        # Duplicates of an event change the score in the same direction, so they can be summed.
        deltas = pin(batch_df.groupBy("user_id", *self.order).agg(*metric_sums()))
        # Stored totals have a null received_at, so they sort before the player's new events.
        previous_totals = pin(players.matching(deltas))
        history = deltas.unionByName(previous_totals, allowMissingColumns=True)

        announcements = self._keyed_table("announcements", "user_id", "milestone")
        crossings = pin(self._first_crossings(history))
        existing = announcements.matching(crossings)
        announcements.upsert(
            crossings.join(existing, ["user_id", "milestone"], "left_anti"), batch_id
        )
        # Commit totals last so that a retried batch starts from the same totals.
        players.upsert(history.groupBy("user_id").agg(*metric_sums()), batch_id)

    def result(self) -> DataFrame:
        return self._keyed_table("announcements", "user_id", "milestone").read()

    def _first_crossings(self, history: DataFrame) -> DataFrame:
        return (
            compute_running_scores(history, self.order, self.contest.bonus_rate)
            .withColumn("milestone", F.explode(F.lit(list(self.milestones))))
            .filter(
                "event_id IS NOT NULL AND score >= milestone AND score - gain < milestone"
            )
            .groupBy("user_id", "milestone")
            .agg(F.min(F.struct(*self.order)).alias("first"))
            .select("user_id", "milestone", "first.event_id", "first.received_at")
        )


def stream_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the event log through `ScoreStream` and return each player's score."""
    job = ScoreStream(spark, output_dir or unique_scratch_path(spark, "live-scores"))
    return replay(job, Tables(spark, data_dir), "game_events")


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the event log through `HourlyActivityStream` and return the hourly aggregates."""
    job = HourlyActivityStream(
        spark, output_dir or unique_scratch_path(spark, "hourly-activity")
    )
    return replay(job, Tables(spark, data_dir), "game_events")


def stream_score_milestones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the event log through `MilestoneStream` and return all milestone announcements."""
    job = MilestoneStream(spark, output_dir or unique_scratch_path(spark, "milestones"))
    return replay(job, Tables(spark, data_dir), "game_events")
