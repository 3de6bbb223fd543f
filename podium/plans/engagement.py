"""Player engagement reports: play sessions and sign-up cohort retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.numbers import coalesce_zero
from podium.functions.times import utc_date, in_time_range
from podium.operators.eligibility import distinct_ids
from podium.operators.metrics import (
    PURPLE,
    filter_attributable_events,
    counted_events,
    with_metrics,
)
from podium.operators.sessions import (
    SESSION_GAP,
    merge_sessions,
    build_partial_sessions,
)
from podium.sources.tables import Tables


def play_sessions(
    spark: SparkSession,
    data_dir: str,
    contest: Contest = MAIN_CONTEST,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Return each player's sessions with their metric totals. Duplicate events count once."""
    sum_cols = ("purple", "legendaries")
    metrics = with_metrics(
        filter_attributable_events(Tables(spark, data_dir).events), contest
    )
    events = metrics.select("event_id", "user_id", "created_at", *sum_cols)
    sessions = merge_sessions(
        build_partial_sessions(events, sum_cols, gap, distinct=True), sum_cols, gap
    )
    return sessions.withColumns(
        {
            "purple": coalesce_zero("purple").cast(PURPLE),
            "legendaries": coalesce_zero("legendaries"),
        }
    )


def signup_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    contest: Contest = MAIN_CONTEST,
    activity_window: timedelta = timedelta(days=6),
) -> DataFrame:
    """Count the scored, reactivated and retained accounts in each weekly sign-up cohort.

    A scored account is reactivated (``woken``) if it had no events in the ``activity_window``
    before the contest, and retained if it had any in the ``activity_window`` after it.
    """
    tables = Tables(spark, data_dir)
    is_pre_contest = in_time_range(
        F.col("created_at"), contest.starts_at - activity_window, contest.starts_at
    )
    is_post_contest = in_time_range(
        F.col("created_at"), contest.ends_at, contest.ends_at + activity_window
    )
    activity = (
        tables.events.filter(is_pre_contest | is_post_contest)
        .groupBy("user_id")
        .agg(
            F.bool_or(is_pre_contest).alias("was_active"),
            F.bool_or(is_post_contest).alias("stayed"),
        )
    )
    scored_players = (
        distinct_ids(counted_events(tables.events, contest))
        .join(activity, "user_id", "left")
        .fillna(False)
    )
    cohorts = (
        tables.accounts.join(scored_players, "user_id", "left")
        .groupBy(F.trunc(utc_date("created_at"), "week").alias("signup_week"))
        .agg(
            F.count("*").alias("accounts"),
            F.count("stayed").alias("scored"),
            F.count_if(~F.col("was_active")).alias("woken"),
            F.count_if("stayed").alias("retained"),
        )
    )
    return cohorts.withColumn("retention", F.try_divide("retained", "scored"))
