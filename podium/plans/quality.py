"""Data quality reports: duplicate and late events, unmatched IDs and payload schema drift."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.text import matches_any_word, lower_case
from podium.functions.times import HOUR, to_micros, utc_date
from podium.operators.eligibility import denied_ids
from podium.operators.metrics import counted_events
from podium.operators.ordered import exact_quantiles
from podium.operators.scoring import boosted_score
from podium.operators.shapes import profile_shapes
from podium.sources.tables import Tables


def duplicate_event_impact(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Return players with duplicate events and their scores before and after deduplication.

    ``copies`` counts duplicates with the same ``event_id``. ``retries`` counts those with the same
    player, timestamp, name and payload but a new ID. Payloads are compared by SHA-256 digest to
    avoid shuffling the full text.
    """
    return compute_duplicate_impact(Tables(spark, data_dir).events, contest)


def compute_duplicate_impact(events: DataFrame, contest: Contest) -> DataFrame:
    """Compute the `duplicate_event_impact` report for the given events."""
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    distinct_actions = (
        counted_events(events, contest)
        .groupBy("user_id", "created_at", "event_name", digest, "purple", "legendaries")
        .agg(F.count("*").alias("rows"), F.count_distinct("event_id").alias("ids"))
    )

    def weighted_score(weight: Column) -> Column:
        purple, legendaries = (
            F.sum(F.col(name) * weight) for name in ("purple", "legendaries")
        )
        return boosted_score(purple, legendaries, contest.bonus_rate)

    player_totals = distinct_actions.groupBy("user_id").agg(
        F.sum(F.col("rows") - F.col("ids")).alias("copies"),
        F.sum(F.col("ids") - 1).alias("retries"),
        weighted_score(F.col("rows")).alias("score"),
        weighted_score(F.lit(1)).alias("clean_score"),
    )
    affected_players = player_totals.filter("copies + retries > 0")
    return affected_players.withColumn(
        "inflation", F.col("score") - F.col("clean_score")
    )


def misnamed_event_losses(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Return the score each player lost to event names with extra whitespace or the wrong case.

    Scoring matches names exactly and silently skips these events. ``due_score`` is the player's
    score with them included.
    """
    event_name = F.col("event_name")
    is_misnamed = F.col("misnamed")
    scored_names = contest.events.scored_events
    canonical_name = F.coalesce(
        *(F.when(matches_any_word(event_name, name), name) for name in scored_names)
    )
    normalized = Tables(spark, data_dir).events.withColumn(
        "misnamed", ~event_name.isin(*scored_names)
    )
    normalized = normalized.withColumn(
        "event_name", F.when(is_misnamed, canonical_name).otherwise(event_name)
    )

    def score_where(condition: Column) -> Column:
        sums = (
            F.sum(F.when(condition, F.col(metric)))
            for metric in ("purple", "legendaries")
        )
        return boosted_score(*sums, contest.bonus_rate)

    return (
        counted_events(normalized, contest)
        .groupBy("user_id")
        .agg(
            F.count_if(is_misnamed).alias("misnamed_events"),
            score_where(~is_misnamed).alias("score"),
            score_where(F.lit(True)).alias("due_score"),
        )
        .filter("misnamed_events > 0")
        .withColumn("loss", F.col("due_score") - F.col("score"))
    )


def event_lateness(
    spark: SparkSession, data_dir: str, late_after: timedelta = HOUR
) -> DataFrame:
    """Return daily event counts and exact quantiles of ingestion delay, in microseconds."""
    delay = F.col("delay")
    delays = (
        Tables(spark, data_dir)
        .events.filter("created_at IS NOT NULL")
        .select(
            utc_date("created_at").alias("event_date"),
            (F.unix_micros("received_at") - F.unix_micros("created_at")).alias("delay"),
        )
    )
    quantiles = dict(
        median_delay=Fraction(1, 2), p99_delay=Fraction(99, 100), max_delay=Fraction(1)
    )
    count_conditions = dict(
        events=F.lit(True), early=delay < 0, late=delay > to_micros(late_after)
    )
    return exact_quantiles(
        delays, ["event_date"], "delay", quantiles, **count_conditions
    )


def source_id_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user IDs in the event log or deny list that have no account, with a suggested match.

    The suggestion is the smallest account ID that differs only in letter case or leading zeros.
    """
    tables = Tables(spark, data_dir)
    event_users = tables.events.filter("user_id IS NOT NULL").select(
        "user_id", F.lit(False).alias("ban")
    )
    source_ids = event_users.unionByName(
        denied_ids(tables.deny_list).withColumn("ban", F.lit(True))
    )
    id_summary = source_ids.groupBy("user_id").agg(
        F.count_if(~F.col("ban")).alias("event_rows"), F.bool_or("ban").alias("denied")
    )
    normalized_id = F.regexp_replace(lower_case(F.col("user_id")), "^0+", "").alias(
        "loose_id"
    )
    account_lookup = tables.accounts.groupBy(normalized_id).agg(
        F.min("user_id").alias("similar_account")
    )
    unmatched = id_summary.join(tables.accounts, "user_id", "left_anti").select(
        "*", normalized_id
    )
    return unmatched.join(account_lookup, "loose_id", "left").drop("loose_id")


def payload_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON paths and types per event name to detect schema drift that scoring misses."""
    return profile_shapes(Tables(spark, data_dir).events, ["event_name"])
