"""Sessionization: group each player's events into sessions separated by an inactivity gap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.times import to_micros, period_index

SESSION_GAP = timedelta(minutes=30)


def build_partial_sessions(
    events: DataFrame,
    sum_cols: Sequence[str] = (),
    gap: timedelta = SESSION_GAP,
    distinct: bool = False,
) -> DataFrame:
    """Pre-aggregate events into one partial session per player and fixed period of length ``gap``.

    Events in the same period always belong to the same session. The window in `merge_sessions`
    therefore sees at most one row per period (48 a day by default), however active the player is.

    With ``distinct``, rows are deduplicated on all columns. Duplicates share a player and period,
    so deduplication and aggregation need only one shuffle. A high-volume player's periods are
    spread across tasks, but each period's events are sorted in one task regardless of their number.
    """
    period = period_index("created_at", gap)
    aggs = {
        "first_at": F.min("created_at"),
        "last_at": F.max("created_at"),
        "events": F.count("*"),
        **{name: F.sum(name) for name in sum_cols},
    }
    if distinct:
        return _aggregate_distinct_events(events, period, aggs)
    grouped = events.groupBy("user_id", period.alias("period"))
    return grouped.agg(*(agg.alias(name) for name, agg in aggs.items())).drop("period")


def merge_sessions(
    partial_sessions: DataFrame,
    sum_cols: Sequence[str] = (),
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``gap`` apart; number them per player."""
    window = Window.partitionBy("user_id").orderBy("first_at")
    prev_end = F.max(F.unix_micros("last_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.unix_micros("first_at") - prev_end > to_micros(gap), F.lit(True)
    )
    numbered = partial_sessions.withColumn("starts", is_new_session).withColumn(
        "session_no", F.count_if("starts").over(window).cast("int")
    )
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *(F.sum(name).alias(name) for name in ("events", *sum_cols)),
    )


def _aggregate_distinct_events(
    events: DataFrame, period: Column, aggs: Mapping[str, Column]
) -> DataFrame:
    # Both windows share one sort. Grouping twice would build several hash tables in the same task.
    value_cols = [name for name in events.columns if name != "user_id"]
    dedup_window = Window.partitionBy("user_id", "period", *value_cols).orderBy(
        "period"
    )
    period_window = Window.partitionBy("user_id", "period").orderBy(*value_cols)
    full_frame = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_cols = (agg.over(full_frame).alias(name) for name, agg in aggs.items())
    return (
        # Add the period column after repartitioning to keep it out of the shuffle data.
        events.repartition("user_id", period)
        .withColumn("period", period)
        .withColumn("_copy", F.row_number().over(dedup_window))
        .filter("_copy = 1")
        .select("user_id", *agg_cols, F.row_number().over(period_window).alias("_row"))
        .filter("_row = 1")
        .drop("_row")
    )
