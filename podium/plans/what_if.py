"""What-if analysis of payouts under alternative rules, and an audit of tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest, utc_datetime
from podium.functions.numbers import coalesce_zero
from podium.functions.times import HOUR, period_index, utc_date
from podium.operators.eligibility import (
    filter_accounts_ignoring_cutoff,
    drop_denied,
    filter_eligible_players,
    flag_denied,
    filter_allowed_players,
)
from podium.operators.joins import broadcast_if_small
from podium.operators.metrics import counted_events
from podium.operators.ordered import with_row_number
from podium.operators.prizes import assign_prizes, clean_schedule
from podium.operators.ranking import METRICS, board_order, rank_players
from podium.operators.scoring import metric_sums, score_events, with_score
from podium.plans.leaderboard import get_contenders
from podium.sources.scratch import pin
from podium.sources.tables import Tables

BONUS_RATES = tuple(map(Decimal, ("0.00", "0.05", "0.10", "0.20", "0.50")))
SIGNUP_CUTOFFS = (
    utc_datetime(2025, 9, 1),
    utc_datetime(2025, 9, 13),
    utc_datetime(2025, 9, 14),
    utc_datetime(2025, 9, 24),
)


def deny_list_impact(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Compare each winner's rank and prize with the deny list and without it (``open``)."""
    tables = Tables(spark, data_dir)
    eligible = filter_eligible_players(
        score_events(tables.events, contest), tables.accounts, contest
    )
    entries = (
        flag_denied(eligible, tables.deny_list)
        .withColumn("variant", _explode_distinct(["open", "real"]))
        .filter("variant = 'open' OR NOT denied")
    )
    comparison = _compare_with_baseline(
        entries, ["open"], "real", tables, contest, keep=["denied"]
    )
    return comparison.filter(
        F.least("rank", "real_rank") <= contest.last_paid_rank
    ).select(
        "user_id",
        "denied",
        F.col("real_rank").alias("rank"),
        F.col("rank").alias("open_rank"),
        F.col("real_tokens").alias("tokens"),
        F.col("tokens").alias("open_tokens"),
        (F.col("real_tokens") - F.col("tokens")).alias("tokens_change"),
    )


def bonus_rate_what_if(
    spark: SparkSession,
    data_dir: str,
    contest: Contest = MAIN_CONTEST,
    rates: Sequence[Decimal] = BONUS_RATES,
) -> DataFrame:
    """Return the winners under each legendary bonus rate, with actual rank and prize change."""
    tables = Tables(spark, data_dir)
    entries = get_contenders(tables, contest).withColumn(
        "variant", _explode_distinct([*rates, contest.bonus_rate])
    )
    rescored = with_score(entries, F.col("variant"))
    comparison = _compare_with_baseline(
        rescored, rates, contest.bonus_rate, tables, contest
    )
    return comparison.filter(F.col("rank") <= contest.last_paid_rank).select(
        F.col("variant").cast("decimal(4,2)").alias("bonus_rate"),
        *("rank", "user_id", "score", "tokens", "real_rank"),
        (F.col("tokens") - F.col("real_tokens")).alias("tokens_change"),
    )


def signup_cutoff_what_if(
    spark: SparkSession,
    data_dir: str,
    contest: Contest = MAIN_CONTEST,
    cutoffs: Sequence[datetime] = SIGNUP_CUTOFFS,
) -> DataFrame:
    """Summarize the eligible player count and winner changes for each sign-up cutoff."""
    tables = Tables(spark, data_dir)
    accounts = filter_accounts_ignoring_cutoff(tables.accounts, contest)
    scored_accounts = score_events(tables.events, contest).join(accounts, "user_id")
    entries = (
        pin(drop_denied(scored_accounts, tables.deny_list))
        .withColumn("variant", _explode_distinct([*cutoffs, contest.signup_before]))
        .filter("created_at < variant")
    )
    changes = _summarize_winner_changes(
        entries, cutoffs, contest.signup_before, tables, contest
    )
    return changes.withColumn("variant", utc_date("variant")).withColumnRenamed(
        "variant", "cutoff"
    )


def grace_period_what_if(
    spark: SparkSession,
    data_dir: str,
    contest: Contest = MAIN_CONTEST,
    hours: Sequence[int] = (0, 1, 6, 24, 72, 120),
) -> DataFrame:
    """Measure how payouts would differ if the board were finalized ``hours`` after the contest.

    Each grace period includes only the events received before it expires, and is compared with a
    baseline computed from the full event log.
    """
    tables = Tables(spark, data_dir)
    unbounded_grace = max(hours) + 1
    grace_periods = sorted({*hours, unbounded_grace})
    hours_late = period_index("received_at", HOUR, contest.ends_at)
    min_grace = F.coalesce(
        *(F.when(hours_late < grace, grace) for grace in grace_periods),
        F.lit(unbounded_grace),
    )
    # Pre-aggregate by the shortest grace period covering each event to avoid exploding raw events.
    totals = (
        counted_events(tables.events, contest)
        .groupBy("user_id", min_grace.alias("seen_from"))
        .agg(*metric_sums())
        .withColumn("variant", _explode_distinct(grace_periods))
        .filter("seen_from <= variant")
        .groupBy("user_id", "variant")
        .agg(*metric_sums())
    )
    scores = with_score(totals, contest.bonus_rate)
    entries = pin(
        filter_allowed_players(scores, tables.accounts, tables.deny_list, contest)
    )
    changes = _summarize_winner_changes(
        entries, hours, unbounded_grace, tables, contest
    )
    return changes.withColumnRenamed("variant", "grace_hours")


def tie_break_audit(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Compare tie-break outcomes for players tied on all metrics with someone on the board.

    ``position`` and ``tokens_by_id`` break ties by user ID; ``rank`` and ``tokens`` are the actual
    results and break ties by username. Players cut from the board by the ID tie-break have a null
    rank.
    """
    tables = Tables(spark, data_dir)
    players = pin(get_contenders(tables, contest))
    board = pin(rank_players(players, contest.board_size))
    schedule = clean_schedule(tables.prize_lines)

    # This subset includes every higher-ranked player, so its row numbers are global positions.
    board_metrics = broadcast_if_small(board.select(*METRICS), contest.board_size)
    candidates = players.drop("username").join(
        board_metrics, list(METRICS), "left_semi"
    )
    ranked = with_row_number(candidates, board_order())
    tie_groups = (
        ranked.groupBy(*METRICS)
        .agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    tied_players = ranked.join(
        broadcast_if_small(tie_groups, contest.board_size), list(METRICS)
    )
    ranked_by_id = tied_players.withColumn("rank", F.col("position"))
    payouts_by_id = assign_prizes(
        ranked_by_id, schedule, contest.last_paid_rank
    ).select(
        "user_id",
        "score",
        "group_size",
        "position",
        F.col("tokens").alias("tokens_by_id"),
    )
    actual_payouts = assign_prizes(
        board.select("user_id", "rank"), schedule, contest.last_paid_rank
    )
    return payouts_by_id.join(actual_payouts, "user_id", "left").select(
        *("user_id", "score", "group_size", "position", "rank"),
        coalesce_zero("tokens").alias("tokens"),
        "tokens_by_id",
    )


def _explode_distinct(values: Sequence[object]) -> Column:
    return F.explode(F.lit(sorted(set(values))))


def _summarize_winner_changes(
    entries: DataFrame,
    variants: Sequence[object],
    baseline: object,
    tables: Tables,
    contest: Contest,
) -> DataFrame:
    """Summarize winner changes from ``baseline``, one row per variant even if it has no players."""
    is_winner, is_baseline_winner = (
        F.coalesce(F.col(rank_col) <= contest.last_paid_rank, F.lit(False))
        for rank_col in ("rank", "real_rank")
    )
    token_gain = F.greatest(F.col("tokens") - F.col("real_tokens"), F.lit(0))
    changes = (
        _compare_with_baseline(entries, variants, baseline, tables, contest)
        .groupBy("variant")
        .agg(
            F.count_if(is_winner & ~is_baseline_winner).alias("new_winners"),
            F.count_if(is_baseline_winner & ~is_winner).alias("lost_winners"),
            F.sum(token_gain).alias("tokens_gained"),
            F.min(F.when(is_winner, F.col("score"))).alias("lowest_winning_score"),
        )
    )
    return (
        tables.spark.range(1, numPartitions=1)
        .select(_explode_distinct(variants).alias("variant"))
        .join(
            entries.groupBy("variant").agg(F.count("*").alias("kept")),
            "variant",
            "left",
        )
        .join(changes, "variant", "left")
        .fillna(0, ["kept", "new_winners", "lost_winners", "tokens_gained"])
    )


def _compare_with_baseline(
    entries: DataFrame,
    variants: Sequence[object],
    baseline: object,
    tables: Tables,
    contest: Contest,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute payouts per ``variant`` of ``entries`` and compare ``variants`` with ``baseline``.

    Returns one row per variant and player who appears on any board. A player absent from a board
    has a null rank and 0 tokens for it. ``keep`` lists player columns to pass through.
    """
    ranked = rank_players(entries, contest.board_size, ["variant"])
    payouts = assign_prizes(
        ranked, clean_schedule(tables.prize_lines), contest.last_paid_rank
    )
    map_entries = F.collect_list(
        F.struct("variant", F.struct("rank", "score", "tokens"))
    )
    players = payouts.groupBy("user_id", *keep).agg(
        F.map_from_entries(map_entries).alias("results")
    )
    variant_result, baseline_result = (
        F.try_element_at("results", key) for key in (F.col("variant"), F.lit(baseline))
    )
    return players.withColumn("variant", _explode_distinct(variants)).select(
        "variant",
        "user_id",
        *keep,
        variant_result["rank"].alias("rank"),
        variant_result["score"].alias("score"),
        coalesce_zero(variant_result["tokens"]).alias("tokens"),
        baseline_result["rank"].alias("real_rank"),
        coalesce_zero(baseline_result["tokens"]).alias("real_tokens"),
    )
