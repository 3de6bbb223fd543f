"""Aggregate events into per-player scores using exact decimal arithmetic."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.numbers import coalesce_zero
from podium.functions.reuse import reusable
from podium.functions.times import period_index
from podium.operators.metrics import PURPLE, counted_events, filter_event_names
from podium.operators.ordered import SortOrder, with_running_totals

SCORE_TYPE = "decimal(38,2)"
SCORE_COLUMNS = ("user_id", "score", "purple", "legendaries")


def boosted_score(
    purple: Column | str, legendaries: Column | str, rate: Column | Decimal
) -> Column:
    """Compute ``purple * (1 + rate * legendaries)``, treating null metrics as 0."""
    return (
        coalesce_zero(purple).cast(PURPLE)
        * (coalesce_zero(legendaries) * F.lit(rate) + 1)
    ).cast(SCORE_TYPE)


def with_score(totals: DataFrame, rate: Column | Decimal) -> DataFrame:
    """Add or replace ``score``, computed from the ``purple`` and ``legendaries`` columns."""
    return totals.withColumn("score", boosted_score("purple", "legendaries", rate))


@reusable
def metric_sums() -> tuple[Column, ...]:
    """Return sum aggregates for ``purple`` and ``legendaries``, aliased to the same names."""
    return (
        coalesce_zero(F.sum("purple")).cast(PURPLE).alias("purple"),
        coalesce_zero(F.sum("legendaries")).alias("legendaries"),
    )


def score_events(events: DataFrame, contest: Contest = MAIN_CONTEST) -> DataFrame:
    """Score every player who has a counted event, in one scan and one shuffle.

    Partial aggregation limits skew: even a very active player shuffles only one row per task.
    """
    totals = counted_events(events, contest).groupBy("user_id").agg(*metric_sums())
    return with_score(totals, contest.bonus_rate).select(*SCORE_COLUMNS)


def score_by_period(
    events: DataFrame, period_length: timedelta, contest: Contest
) -> DataFrame:
    """Compute each player's cumulative score after every period with a counted event.

    A row is valid from the end of ``first_period`` through the end of ``last_period``; periods are
    1-based. Events are pre-aggregated, so the window sees at most one row per player and period.
    """
    period = (period_index("created_at", period_length, contest.starts_at) + 1).cast(
        "int"
    )
    grouped = counted_events(events, contest).groupBy(
        "user_id", period.alias("first_period")
    )
    window = Window.partitionBy("user_id").orderBy("first_period")
    next_period = F.lead(
        "first_period", default=contest.periods(period_length) + 1
    ).over(window)
    totals = grouped.agg(*metric_sums()).withColumns(
        {
            "purple": F.sum("purple").over(window).cast(PURPLE),
            "legendaries": F.sum("legendaries").over(window),
            "last_period": next_period - 1,
        }
    )
    return with_score(totals, contest.bonus_rate)


def compute_running_scores(
    increments: DataFrame, order: SortOrder, rate: Decimal
) -> DataFrame:
    """Convert metric increments to per-player running totals, adding ``score`` and ``gain``.

    ``order`` must uniquely order each player's rows. One player's rows may span many tasks.
    """
    delta_cols = {"purple": "earned", "legendaries": "drawn"}
    totals = with_running_totals(
        increments.withColumnsRenamed(delta_cols), ["user_id"], order, sums=delta_cols
    )
    prev_score = boosted_score(
        F.expr("purple - earned"), F.expr("legendaries - drawn"), rate
    )
    return (
        with_score(totals, rate)
        .withColumns(
            {
                "purple": F.col("purple").cast(PURPLE),
                "gain": F.col("score") - prev_score,
            }
        )
        .drop(*delta_cols.values())
    )


def sum_rewards(metrics: DataFrame, contest: Contest = MAIN_CONTEST) -> DataFrame:
    """Sum ``purple`` per player over reward events with no ``fault``. Null ids form one group."""
    rewards = filter_event_names(metrics, contest.events.reward_events).filter(
        "fault IS NULL"
    )
    return rewards.groupBy("user_id").agg(F.sum("purple").cast(PURPLE).alias("purple"))


def count_matching_items(items: DataFrame, predicate: Column) -> DataFrame:
    """Count each player's items that match ``predicate`` as ``legendaries``; 0 if none match."""
    return items.groupBy("user_id").agg(F.count_if(predicate).alias("legendaries"))


def merge_metrics(left: DataFrame, right: DataFrame, key: str = "user_id") -> DataFrame:
    """Combine two per-key aggregates with a full outer join on ``key``."""
    return left.join(right, key, "full")
