"""Event log reports: reward and draw metrics, reward sources and drop rates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.payload import json_path_string
from podium.functions.times import contest_day
from podium.operators.metrics import (
    PURPLE,
    contest_events,
    counted_events,
    explode_items,
    filter_event_names,
    scored_events,
    with_metrics,
)
from podium.operators.scoring import count_matching_items, merge_metrics, sum_rewards
from podium.sources.tables import Tables


def event_metrics(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Return the metrics of each reward and draw event, or its payload parse error in ``fault``."""
    return scored_events(Tables(spark, data_dir).events, contest).select(
        *("event_id", "user_id", "created_at", "event_name"),
        *("purple", "items", "legendaries", "fault", "counted"),
    )


def draw_items(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Explode each draw with a valid payload into one row per item, with its banner and rarity."""
    draws = filter_event_names(
        Tables(spark, data_dir).events, [contest.events.draw_event]
    )
    extract_banner = partial(json_path_string, path=contest.events.banner_path)
    metrics = with_metrics(draws, contest, banner=extract_banner)
    return explode_items(metrics, "event_id", "user_id", "banner")


def reward_draw_merge(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Outer-join each player's reward total and legendary count, with null for a missing side.

    Events without a user id produce one row per side with a null id. The two sides read
    different event names, so no payload is parsed twice.
    """
    metrics = contest_events(Tables(spark, data_dir).events, contest)
    items = explode_items(
        filter_event_names(metrics, [contest.events.draw_event]), "user_id"
    )
    legendary_counts = count_matching_items(
        items, F.col("rarity") == contest.bonus_rarity
    )
    sides = (
        F.when(F.col("legendaries").isNull(), "rewards")
        .when(F.col("purple").isNull(), "draws")
        .otherwise("both")
    )
    merged = merge_metrics(sum_rewards(metrics, contest), legendary_counts)
    return merged.select("user_id", sides.alias("sides"), "purple", "legendaries")


def reward_source_rollup(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Roll up the contest's non-zero reward amounts by day, event name and payload path."""
    rewards = filter_event_names(
        Tables(spark, data_dir).events, contest.events.reward_events
    )
    amount_by_source = F.create_map(
        F.lit("direct"), "direct", F.lit("nested"), "nested"
    )
    amounts = counted_events(rewards, contest).select(
        contest_day("created_at", contest.starts_at).alias("contest_day"),
        "event_name",
        "user_id",
        F.explode(amount_by_source).alias("source", "amount"),
    )
    rollup_cols = ["contest_day", "event_name", "source"]
    # Pre-aggregate per player, because a rollup duplicates its input for each grouping set.
    player_totals = (
        amounts.filter("amount != 0")
        .groupBy(*rollup_cols, "user_id")
        .agg(
            F.count("*").alias("amounts"),
            F.sum(F.col("amount").cast(PURPLE)).alias("purple"),
        )
    )
    return player_totals.rollup(*rollup_cols).agg(
        F.sum("amounts").alias("amounts"),
        F.count_distinct("user_id").alias("players"),
        F.sum("purple").cast(PURPLE).alias("purple"),
    )


def draw_rarity_rates(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Return the observed drop rate per banner and rarity, with distinct draw and player counts."""
    # Duplicates of an event share a user id, so each of these rows is one distinct draw.
    per_draw = (
        draw_items(spark, data_dir, contest)
        .groupBy("banner", "rarity", "event_id", "user_id")
        .agg(F.count("*").alias("items"))
    )
    rarity_counts = per_draw.groupBy("banner", "rarity").agg(
        F.sum("items").alias("items"),
        F.count("*").alias("draws"),
        F.count_distinct("user_id").alias("players"),
    )
    banner_total = F.sum("items").over(Window.partitionBy("banner"))
    return rarity_counts.withColumn("share", F.col("items") / banner_total)
