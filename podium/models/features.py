"""Per-player features. All are plain aggregates, so high-volume players cause no task skew."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.contest import Contest
from podium.functions.numbers import floor_div, coalesce_zero
from podium.functions.times import MINUTE, period_index
from podium.operators.graph import build_wallet_edges
from podium.operators.metrics import filter_attributable_events, counted_events
from podium.operators.scoring import metric_sums


def build_activity_features(events: DataFrame, contest: Contest) -> DataFrame:
    """Aggregate counted ``rewards``, drawn ``items`` and both score metrics per scored player."""
    is_reward = F.col("event_name").isin(*contest.events.reward_events)
    return (
        counted_events(events, contest)
        .groupBy("user_id")
        .agg(
            F.count_if(is_reward).alias("rewards"),
            F.sum("items").alias("items"),
            *metric_sums(),
        )
    )


def pace(
    events: DataFrame, until: datetime | None = None, **count_conditions: Column
) -> DataFrame:
    """Compute per-player activity volume and rate features from event timestamps.

    ``minutes`` and ``days`` count active minutes and days, ``peak`` is the maximum events per
    minute, and ``quick_share`` is the fraction of events that follow another in the same minute.
    Each entry in ``count_conditions`` adds a column counting the events that match it. Events at
    or after ``until`` contribute only to those conditional counts.
    """
    event_time = F.col("created_at")
    conditional_counts = (
        F.count_if(condition).alias(name)
        for name, condition in count_conditions.items()
    )
    per_minute = (
        filter_attributable_events(events)
        .withColumn(
            "at", F.when(event_time < until, event_time) if until else event_time
        )
        .groupBy("user_id", period_index("at", MINUTE).alias("minute"))
        .agg(
            F.count("at").alias("events"),
            F.max("at").alias("last_at"),
            *conditional_counts,
        )
    )
    per_player = per_minute.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.count("minute").alias("minutes"),
        F.count_distinct(floor_div(F.col("minute"), 24 * 60)).alias("days"),
        F.max("events").alias("peak"),
        F.max("last_at").alias("last_at"),
        *(F.sum(name).alias(name) for name in count_conditions),
    )
    return per_player.withColumn(
        "quick_share", coalesce_zero(1 - F.try_divide("minutes", "events"))
    )


def build_wallet_features(wallet_links: DataFrame) -> DataFrame:
    """Count each linked player's ``wallets`` and the ``partners`` on their most shared wallet."""
    return (
        build_wallet_edges(wallet_links)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("wallets"),
            (F.max("wallet_players") - 1).alias("partners"),
        )
    )
