"""Approximate queries over sketches and samples, for cases where exact results cost too much."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.numbers import coalesce_zero
from podium.functions.times import contest_day, utc_date
from podium.operators.contests import join_events_to_contests, score_contests
from podium.operators.eligibility import denied_ids, flag_members
from podium.operators.metrics import filter_attributable_events, counted_events
from podium.operators.ordered import exact_quantiles, with_row_number
from podium.operators.ranking import top_n
from podium.operators.scoring import score_events
from podium.operators.screen import apply_bloom_filter, build_bloom_filter
from podium.sources.scratch import pin, unique_scratch_path
from podium.sources.store import StoredTable
from podium.sources.tables import Tables

QUANTILES = tuple(map(Decimal, ("0.25", "0.50", "0.75", "0.90", "0.99")))

# Distinct-count sketches have 2^14 buckets, for a standard error of 0.8%.
_SKETCH_BITS = 14


def build_daily_player_sketches(events: DataFrame) -> DataFrame:
    """Return each date's event count and an 8 KB HyperLogLog ``sketch`` of its players."""
    # Hash the ids first, because the sketch ignores empty strings.
    player_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_BITS).alias(
        "sketch"
    )
    by_date = filter_attributable_events(events).groupBy(
        utc_date("created_at").alias("event_date")
    )
    return by_date.agg(F.count("*").alias("events"), player_sketch)


def estimate_distinct_players(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the distinct players in an inclusive date range by merging daily sketches."""
    sketches_in_range = sketches.filter(
        F.col("event_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).first()[0]


def approx_active_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily player sketches, and estimate daily and trailing 7-day active players."""
    table = StoredTable(
        spark, output_dir or unique_scratch_path(spark, "player-sketches")
    )
    table.replace(build_daily_player_sketches(Tables(spark, data_dir).events))
    lagged_sketches = table.read().withColumn("ago", F.explode(F.lit(list(range(7)))))
    is_same_day = F.col("ago") == 0
    estimates = lagged_sketches.groupBy(
        F.date_add("event_date", "ago").alias("event_date")
    ).agg(
        F.max(F.when(is_same_day, F.col("events"))).alias("events"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias("players"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players_7d"),
    )
    return estimates.filter("events IS NOT NULL")


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    contest: Contest = MAIN_CONTEST,
    quantiles: Sequence[Decimal] = QUANTILES,
) -> DataFrame:
    """Compute score quantiles per contest, for setting prize tiers without sorting the players."""
    tables = Tables(spark, data_dir)
    contest_scores = score_contests(tables.events, tables.contests, contest)
    scores = pin(contest_scores.select("contest_id", "score"))
    probabilities = {
        f"cut_{i}": Fraction(quantile) for i, quantile in enumerate(quantiles)
    }
    cutoffs = exact_quantiles(scores, ["contest_id"], "score", probabilities)
    labels = F.lit(list(quantiles)).cast("array<decimal(3,2)>")
    score_by_quantile = F.map_from_arrays(labels, F.array(*probabilities))
    unpivoted = cutoffs.select(
        "contest_id", F.explode(score_by_quantile).alias("quantile", "score")
    )
    player_counts = scores.groupBy("contest_id").agg(F.count("*").alias("players"))
    return unpivoted.join(player_counts, "contest_id").select(
        "contest_id", "quantile", "players", "score"
    )


def approx_player_percentile(
    spark: SparkSession,
    data_dir: str,
    contest: Contest = MAIN_CONTEST,
    num_buckets: int = 100,
) -> DataFrame:
    """Estimate the fraction of scored players below each player, to within ``0.5 / num_buckets``.

    Each score is compared with ``num_buckets`` exact quantiles, which avoids ranking the players.
    """
    scores = pin(
        score_events(Tables(spark, data_dir).events, contest).select("user_id", "score")
    )
    midpoints = {
        f"cut_{i}": Fraction(2 * i + 1, 2 * num_buckets) for i in range(num_buckets)
    }
    cutoffs = (
        exact_quantiles(scores, [], "score", midpoints)
        .select(F.array(*midpoints))
        .scalar()
    )
    num_below = F.array_size(F.filter("cuts", lambda cutoff: cutoff < F.col("score")))
    with_cutoffs = scores.withColumn("cuts", cutoffs)
    return with_cutoffs.select(
        "user_id", "score", (num_below / num_buckets).alias("share_below")
    )


def approx_heavy_players(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find each day's heavy hitters: the players with at least ``min_share`` of its events.

    Players just below the threshold may also be returned. A daily frequent-items sketch avoids
    shuffling all players. For any input, its count error is less than a tenth of ``min_share``
    of the day's events.
    """
    threshold = 0.9 * min_share
    top_k = F.call_function(
        "approx_top_k",
        F.col("user_id"),
        F.lit(int(2 / min_share)),
        F.lit(int(50 / min_share)),
    )
    daily_top_k = (
        filter_attributable_events(Tables(spark, data_dir).events)
        .groupBy(utc_date("created_at").alias("event_date"))
        .agg(F.count("*").alias("day_events"), top_k.alias("frequent"))
    )
    exploded_top_k = F.inline("frequent").alias("user_id", "events")
    candidates = daily_top_k.select("event_date", exploded_top_k, "day_events")
    return candidates.filter(F.col("events") >= F.col("day_events") * threshold)


def approx_contest_overlap(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Estimate the size of the player union and intersection for each pair of contests.

    Each contest is reduced to a theta sketch, so the cost per pair does not grow with player count.
    """
    tables = Tables(spark, data_dir)
    contests = tables.contests
    sketches = pin(
        join_events_to_contests(tables.events, contests, contest)
        .filter("counted")
        .groupBy("contest_id")
        .agg(F.theta_sketch_agg(F.xxhash64("user_id"), _SKETCH_BITS).alias("sketch"))
    )
    indexed = with_row_number(contests.select("contest_id"), ["contest_id"])
    indexed = indexed.join(sketches, "contest_id", "left").select(
        "position", "contest_id", "sketch"
    )
    earlier_positions = F.explode(F.sequence(F.lit(0), F.col("position") - 1))
    later_contests = indexed.toDF("position", "contest_b", "b").withColumn(
        "position", earlier_positions
    )
    pairs = indexed.toDF("position", "contest_a", "a").join(later_contests, "position")

    union_sketch = F.coalesce(F.theta_union("a", "b", _SKETCH_BITS), "a", "b")
    union_size = coalesce_zero(F.theta_sketch_estimate(union_sketch))
    intersection_size = coalesce_zero(
        F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    )
    return pairs.select(
        "contest_a",
        "contest_b",
        union_size.alias("in_either"),
        F.least(intersection_size, union_size).alias("in_both"),
    )


def approx_deny_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the deny list as a Bloom filter; return approximate and exact matches per account."""
    tables = Tables(spark, data_dir)
    denied = pin(denied_ids(tables.deny_list))
    table = StoredTable(spark, output_dir or unique_scratch_path(spark, "deny-screen"))
    table.replace(build_bloom_filter(denied))
    accounts = flag_members(tables.accounts.select("user_id"), denied, "denied")
    return apply_bloom_filter(accounts, table.read())


def audit_event_sample(
    spark: SparkSession,
    data_dir: str,
    contest: Contest = MAIN_CONTEST,
    sample_size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return a uniform sample of ``sample_size`` counted events per contest day and event name.

    The events with the smallest id hashes are selected, so the sample is deterministic regardless
    of how the log is partitioned or ordered.
    """
    stratum_cols = ["contest_day", "event_name"]
    day = contest_day("created_at", contest.starts_at).alias("contest_day")
    counted = counted_events(Tables(spark, data_dir).events, contest)
    events = pin(
        counted.select(
            "event_id", day, "event_name", "user_id", "purple", "legendaries"
        ).distinct()
    )
    stratum_sizes = events.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_events")
    )
    sample = top_n(
        events,
        [F.xxhash64(F.lit(seed), "event_id"), "event_id"],
        sample_size,
        "n",
        stratum_cols,
    )
    return sample.join(stratum_sizes, stratum_cols).select(
        *events.columns, "stratum_events"
    )
