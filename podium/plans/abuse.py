"""Find deny list candidates: draw outliers, reward bursts, amount outliers and lookalike names."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.numbers import coalesce_zero
from podium.functions.payload import json_path_text
from podium.functions.text import lower_case
from podium.functions.times import MINUTE
from podium.operators.bursts import compute_peak_counts
from podium.operators.eligibility import flag_denied, is_name_missing
from podium.operators.joins import SaltedRows, broadcast_if_small
from podium.operators.metrics import (
    filter_attributable_events,
    counted_events,
    filter_event_names,
    with_metrics,
)
from podium.operators.names import fuzzy_join_names
from podium.operators.ordered import exact_quantiles
from podium.plans.leaderboard import get_contenders, select_winners
from podium.sources.scratch import pin, stage
from podium.sources.tables import Tables

# A human cannot claim this many rewards in one minute.
MIN_BURST_REWARDS = 10


def lucky_draw_outliers(
    spark: SparkSession,
    data_dir: str,
    contest: Contest = MAIN_CONTEST,
    min_items: int = 20,
    min_z_score: float = 4.0,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Find players who drew far more legendaries than the overall drop rate predicts, by z-score.

    ``metrics`` is the precomputed output of `extract_counted_metrics`, if available.
    """
    tables = Tables(spark, data_dir)
    draws = filter_event_names(metrics or tables.events, [contest.events.draw_event])
    draws = counted_events(draws, contest)
    sum_exprs = [F.sum(name).alias(name) for name in ("items", "legendaries")]
    distinct_draws = draws.select(
        "event_id", "user_id", "items", "legendaries"
    ).distinct()
    player_totals = pin(distinct_draws.groupBy("user_id").agg(*sum_exprs))

    total_items, total_legendaries = player_totals.agg(*sum_exprs).first()
    drop_rate = total_legendaries / total_items if total_items else 0.0
    expected = F.col("items") * drop_rate
    z_score = F.try_divide(
        F.col("legendaries") - expected, F.sqrt(expected * (1 - drop_rate))
    )
    outliers = player_totals.filter(
        (F.col("items") >= min_items) & (z_score >= min_z_score)
    )
    return flag_denied(
        outliers.withColumns({"expected": expected, "z": z_score}), tables.deny_list
    )


def reward_bursts(
    spark: SparkSession,
    data_dir: str,
    contest: Contest = MAIN_CONTEST,
    window_size: timedelta = MINUTE,
    min_peak: int = MIN_BURST_REWARDS,
) -> DataFrame:
    """Find players who claimed rewards faster than a human could, with their peak window."""
    tables = Tables(spark, data_dir)
    return flag_denied(
        detect_reward_bursts(tables.events, contest, window_size, min_peak),
        tables.deny_list,
    )


def detect_reward_bursts(
    events: DataFrame,
    contest: Contest,
    window_size: timedelta = MINUTE,
    min_peak: int = MIN_BURST_REWARDS,
) -> DataFrame:
    """Find players with at least ``min_peak`` distinct rewards in one sliding time window."""
    rewards = filter_attributable_events(
        filter_event_names(events, contest.events.reward_events)
    )
    counts_by_time = rewards.groupBy("user_id", "created_at").agg(
        F.count_distinct("event_id").alias("count")
    )
    return compute_peak_counts(counts_by_time, window_size, min_peak).withColumnRenamed(
        "events", "rewards"
    )


def reward_amount_outliers(
    spark: SparkSession,
    data_dir: str,
    contest: Contest = MAIN_CONTEST,
    factor: int = 10,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Find rewards greater than ``factor`` times the median reward for their challenge.

    ``metrics`` is the precomputed output of `extract_counted_metrics`, including a ``challenge``
    column, if available.
    """
    source = metrics or Tables(spark, data_dir).events
    events = filter_event_names(source, contest.events.reward_events)
    extract_challenge = partial(json_path_text, path=contest.events.challenge_path)
    paid_events = with_metrics(events, contest, challenge=extract_challenge).filter(
        "counted AND purple > 0"
    )
    columns = (
        "event_id",
        "user_id",
        "try_cast(challenge AS bigint) AS challenge_id",
        "purple",
    )
    rewards = pin(
        paid_events.selectExpr(*columns).filter("challenge_id IS NOT NULL").distinct()
    )
    quantiles = {"usual_purple": Fraction(1, 2)}
    medians = pin(exact_quantiles(rewards, ["challenge_id"], "purple", quantiles))
    return (
        SaltedRows(rewards, "challenge_id")
        .join(medians, most_rows=medians.count())
        .filter(F.col("purple") > F.col("usual_purple") * factor)
        .select(*rewards.columns, "usual_purple")
    )


def winner_name_lookalikes(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """For each named winner, count the other accounts whose name is within edit distance 1."""
    tables = Tables(spark, data_dir)
    named_accounts = tables.accounts.filter(
        ~is_name_missing(contest.placeholder_names)
    ).select("user_id", lower_case(F.col("username")).alias("name"))
    winners = pin(
        select_winners(get_contenders(tables, contest), contest).select(
            "user_id", "rank"
        )
    )
    winners = broadcast_if_small(winners, contest.last_paid_rank)
    winner_names = stage(
        winners.join(named_accounts, "user_id").withColumnRenamed("name", "probe")
    )

    # Aggregate accounts by name, keeping winners in separate rows to exclude self-matches.
    name_counts = (
        named_accounts.join(
            winners.withColumnRenamed("rank", "own_rank"), "user_id", "left"
        )
        .groupBy("name", "own_rank")
        .agg(F.count("*").alias("accounts"), F.min("user_id").alias("first_id"))
    )
    not_self = ~F.col("own_rank").eqNullSafe(F.col("rank"))
    exact_matches, fuzzy_matches = (
        F.when(not_self & (F.col("edits") == n), F.col("accounts")) for n in (0, 1)
    )
    return (
        fuzzy_join_names(winner_names, name_counts)
        .groupBy("rank", "user_id")
        .agg(
            coalesce_zero(F.sum(exact_matches)).alias("same_name"),
            coalesce_zero(F.sum(fuzzy_matches)).alias("one_edit"),
            F.min(F.when(not_self, F.col("first_id"))).alias("first_lookalike"),
        )
    )
