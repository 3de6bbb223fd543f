"""Data for the public page: the formatted payout table, search results and last-seen labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.numbers import display_number, display_usd, coalesce_zero
from podium.functions.text import escape_html
from podium.functions.times import format_age
from podium.operators.joins import SaltedRows
from podium.operators.names import match_searches, search_key
from podium.operators.ranking import METRICS
from podium.plans.leaderboard import contest_payouts
from podium.sources.scratch import pin, stage
from podium.sources.tables import SNAPSHOT_TIME, Tables


def format_report(payouts: DataFrame) -> DataFrame:
    """Format payouts for display, with HTML-escaped names and thousands separators."""
    return payouts.select(
        "rank",
        escape_html(F.col("username")).alias("name_html"),
        *(
            display_number(F.col(name)).alias(f"{name}_text")
            for name in (*METRICS, "tokens")
        ),
        display_usd(F.col("usd")).alias("usd_text"),
    )


def display_report(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Return the final payouts formatted for the public page."""
    return format_report(contest_payouts(spark, data_dir, contest))


def player_search(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Return the match count and top-ranked leaderboard match for each logged search.

    Usernames are matched by substring. Search terms are deduplicated, so each is evaluated once.
    """
    board = stage(contest_payouts(spark, data_dir, contest).drop(*METRICS, "usd"))
    searches = Tables(spark, data_dir).searches.select(
        "search_id", search_key(F.col("search_text")).alias("needle")
    )
    term_counts = pin(searches.groupBy("needle").count())
    rank_lookup = board.select(F.col("rank").alias("best_rank"), "user_id", "tokens")
    term_results = (
        match_searches(term_counts.select("needle"), board)
        .groupBy("needle")
        .agg(F.count("*").alias("matches"), F.min("rank").alias("best_rank"))
        .join(rank_lookup, "best_rank")
    )
    search_results = SaltedRows(searches, "needle", counts=term_counts).join(
        term_results, "left"
    )
    return search_results.select(
        "search_id",
        coalesce_zero("matches").alias("matches"),
        "best_rank",
        "user_id",
        "tokens",
    )


def last_seen_labels(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each account's last event time (or signup time) with a relative time label."""
    tables = Tables(spark, data_dir)
    activity = tables.events.groupBy("user_id").agg(
        F.max("created_at").alias("last_event_at")
    )
    last_seen = F.coalesce("last_event_at", "created_at")
    return tables.accounts.join(activity, "user_id", "left").select(
        "user_id",
        last_seen.alias("last_seen_at"),
        format_age(last_seen, as_of).alias("label"),
    )
