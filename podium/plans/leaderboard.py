"""Leaderboard queries: scores, eligibility, ranks and prizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.text import has_prefix
from podium.operators.eligibility import (
    denied_ids,
    filter_eligible_accounts,
    filter_eligible_players,
    flag_denied,
    filter_allowed_players,
    is_name_missing,
    resolve_display_name,
    verdict_counts,
    with_verdict,
)
from podium.operators.ordered import with_row_number
from podium.operators.prizes import assign_prizes, clean_schedule, compute_pool_totals
from podium.operators.ranking import BOARD_COLUMNS, board_order, rank_players
from podium.operators.scoring import score_events
from podium.sources.tables import Tables

PAYOUT_COLUMNS = ("rank", *BOARD_COLUMNS, "tokens", "usd")


def get_contenders(
    tables: Tables, contest: Contest = MAIN_CONTEST, metrics: DataFrame | None = None
) -> DataFrame:
    """Return the scored players who are eligible and not denied, with metrics and display name."""
    scores = score_events(metrics or tables.events, contest)
    return filter_allowed_players(scores, tables.accounts, tables.deny_list, contest)


def select_winners(players: DataFrame, contest: Contest = MAIN_CONTEST) -> DataFrame:
    """Rank the contenders and return those with a paid ``rank``."""
    ranked = rank_players(players, contest.board_size)
    return ranked.filter(F.col("rank") <= contest.last_paid_rank)


def build_payout_table(
    players: DataFrame, prize_lines: DataFrame, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Rank the top ``contest.board_size`` contenders and add each rank's ``tokens`` and ``usd``."""
    ranked = rank_players(players, contest.board_size)
    return assign_prizes(ranked, clean_schedule(prize_lines), contest.last_paid_rank)


def contest_payouts(
    spark: SparkSession,
    data_dir: str,
    contest: Contest = MAIN_CONTEST,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """The final rank and prize of every player on the board, straight from the event log.

    ``metrics`` are the log's `counted_metrics`, if they are at hand.
    """
    tables = Tables(spark, data_dir)
    payouts = build_payout_table(
        get_contenders(tables, contest, metrics), tables.prize_lines, contest
    )
    return payouts.select(*PAYOUT_COLUMNS)


def eligible_player_lookup(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Return the eligible scored players with their display names, highest score first.

    ``ord`` is a player's position among all scored players, so ineligible ones leave gaps in it.
    """
    tables = Tables(spark, data_dir)
    ranked = with_row_number(score_events(tables.events, contest), board_order(), "ord")
    eligible = filter_eligible_players(ranked, tables.accounts, contest)
    return eligible.select("user_id", "username", F.col("ord").cast("int")).orderBy(
        "ord"
    )


def exclusion_funnel(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Return a single row with the number of scored players and how many each rule excluded.

    A player who is both ineligible and on the deny list counts as ineligible only.
    """
    tables = Tables(spark, data_dir)
    deny_list = tables.deny_list
    classified = with_verdict(
        score_events(tables.events, contest),
        filter_eligible_accounts(tables.accounts, contest),
        deny_list,
    )
    deny_list_ids = denied_ids(deny_list).withColumnRenamed("user_id", "listed_id")
    counts = classified.unionByName(deny_list_ids, allowMissingColumns=True).agg(
        *verdict_counts(), F.count("listed_id").alias("deny_ids")
    )
    return counts.select(
        "scored",
        (F.col("denied") + F.col("kept")).alias("eligible"),
        "ineligible",
        "denied",
        "kept",
        "deny_ids",
        F.least("kept", F.lit(contest.board_size)).alias("qualifying"),
    )


def account_eligibility(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Return each account's display name and the first eligibility rule it fails, if any."""
    tables = Tables(spark, data_dir)
    accounts = flag_denied(tables.accounts, tables.deny_list)
    status = (
        F.when(F.col("created_at").isNull(), "no_signup_time")
        .when(F.col("created_at") >= contest.signup_before, "late_signup")
        .when(
            has_prefix(F.col("user_id"), contest.excluded_id_prefix), "excluded_prefix"
        )
        .when(F.col("denied"), "denied")
        .otherwise("ok")
    )
    classified = accounts.select(
        "user_id",
        "username",
        is_name_missing(contest.placeholder_names).alias("shown_by_id"),
        status.alias("status"),
    )
    return resolve_display_name(classified, contest.placeholder_names)


def prize_schedule_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the hand-edited prize file into one typed row per rank, with its source line number."""
    return clean_schedule(Tables(spark, data_dir).prize_lines)


def prize_pool_totals(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Reconcile the prize schedule against the advertised pool and token rate."""
    return compute_pool_totals(prize_schedule_clean(spark, data_dir), contest)
