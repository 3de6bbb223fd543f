"""Burst detection: each player's peak event count within a sliding time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.times import to_micros, period_index
from podium.operators.joins import SaltedRows
from podium.operators.ordered import with_running_totals
from podium.sources.scratch import pin


def compute_peak_counts(
    event_counts: DataFrame, window_duration: timedelta, min_peak: int = 1
) -> DataFrame:
    """Return each player's sliding-window ``peak``, earliest ``peak_start`` and total ``events``.

    ``event_counts`` has a ``count`` per ``user_id`` and ``created_at``. Each window starts at an
    event and is end-exclusive. Players whose peak is below ``min_peak`` are omitted.

    Time is bucketed into periods of ``window_duration``, so a window covers the end of one period
    and the start of the next. Its count is the period total, minus that period's events before the
    window, plus the next period's events inside it. This requires only one running sum.
    """
    event_counts = pin(event_counts).withColumn(
        "period", period_index("created_at", window_duration)
    )
    candidate_periods = pin(_find_candidate_periods(event_counts, min_peak))
    deltas = event_counts.selectExpr(
        "user_id",
        "created_at",
        f"pmod(unix_micros(created_at), {to_micros(window_duration)}) AS offset",
        "stack(2, period, -count, period - 1, count) AS (period, step)",
    )
    candidate_deltas = SaltedRows(deltas, "user_id", "period").join(
        candidate_periods, most_rows=candidate_periods.count()
    )
    running_totals = with_running_totals(
        candidate_deltas,
        ["user_id", "period"],
        ["offset", "step"],
        sums={"change": "step"},
    )
    window_counts = running_totals.filter("step < 0").withColumn(
        "in_span", F.expr("total + change - step")
    )
    peaks = window_counts.groupBy("user_id").agg(
        F.max("in_span").alias("peak"),
        F.min_by("created_at", F.expr("struct(-in_span, created_at)")).alias(
            "peak_start"
        ),
        F.max("events").alias("events"),
    )
    return peaks.filter(F.col("peak") >= min_peak)


def _find_candidate_periods(event_counts: DataFrame, min_peak: int) -> DataFrame:
    """Return the periods in which a player's peak window could start.

    The total of the player's busiest period is a lower bound on the peak. The combined total of a
    period and the next is an upper bound for any window starting in that period.
    """
    player_window = Window.partitionBy("user_id")
    two_period_window = player_window.orderBy("period").rangeBetween(
        Window.currentRow, 1
    )
    totals = event_counts.groupBy("user_id", "period").agg(
        F.sum("count").alias("total")
    )
    lower_bound = F.greatest(F.max("total").over(player_window), F.lit(min_peak))
    return (
        totals.withColumn("events", F.sum("total").over(player_window))
        .withColumn("promising", F.sum("total").over(two_period_window) >= lower_bound)
        .filter("promising")
        .drop("promising")
    )
