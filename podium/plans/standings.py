"""Standings across multiple contests, across all contenders and over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.numbers import floor_div, log_bucket, coalesce_zero
from podium.functions.times import DAY, HOUR, period_start
from podium.operators.contests import rank_contests
from podium.operators.eligibility import filter_allowed_players
from podium.operators.metrics import counted_events
from podium.operators.ordered import with_row_number
from podium.operators.prizes import assign_prizes, clean_schedule, prize_sum_exprs
from podium.operators.ranking import METRICS, board_order, top_n, rank_players
from podium.operators.scoring import (
    SCORE_TYPE,
    metric_sums,
    compute_running_scores,
    score_by_period,
)
from podium.plans.leaderboard import PAYOUT_COLUMNS, get_contenders
from podium.sources.scratch import pin, unique_scratch_path
from podium.sources.store import StoredTable
from podium.sources.tables import Tables

# Tied players are joined in blocks of this many positions, so large ties do not skew the join.
_TIE_BLOCK = 1_000


def compute_contest_payouts(
    tables: Tables, contests: DataFrame, base_contest: Contest
) -> DataFrame:
    """Compute payouts for each contest, using its own window, cutoff, bonus and rank limits."""
    ranked = rank_contests(
        tables.events, tables.accounts, tables.deny_list, contests, base_contest
    )
    payouts = assign_prizes(
        ranked, clean_schedule(tables.prize_lines), F.col("last_paid_rank")
    )
    return payouts.select("contest_id", *PAYOUT_COLUMNS)


def multi_contest_payouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
    rerun: Sequence[int] = (),
) -> DataFrame:
    """Write the ranks and prizes of every contest to a table partitioned by contest.

    If ``rerun`` lists contest IDs, only those partitions are recomputed and overwritten.
    """
    tables = Tables(spark, data_dir)
    path = output_dir or unique_scratch_path(spark, "contest-payouts")
    table = StoredTable(spark, path, partition_by="contest_id")
    if rerun:
        rerun_contests = tables.contests.filter(F.col("contest_id").isin(*rerun))
        table.replace_partitions(
            compute_contest_payouts(tables, rerun_contests, contest), clear=rerun
        )
    else:
        table.replace(compute_contest_payouts(tables, tables.contests, contest))
    return table.read().select("contest_id", *PAYOUT_COLUMNS)


def season_standings(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Rank every player who appears on a board by total winnings across all contests."""
    tables = Tables(spark, data_dir)
    totals = (
        compute_contest_payouts(tables, tables.contests, contest)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("boards"),
            F.count_if(F.col("tokens") > 0).alias("prizes"),
            F.min("rank").alias("best_rank"),
            *prize_sum_exprs("total_"),
        )
    )
    ranked = with_row_number(
        totals, [F.desc("total_tokens"), "best_rank", "user_id"], "season_rank"
    )
    return ranked.select(
        "user_id", F.col("season_rank").cast("int"), *totals.columns[1:]
    )


def full_standings(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Return each contender's position, gap to the player above and share of lower scorers."""
    players = get_contenders(Tables(spark, data_dir), contest)
    ranked = with_row_number(players, board_order(), total="players")
    position = F.col("position")
    first_position = F.col("first")
    last_position = F.col("last")

    tie_groups = ranked.groupBy("score").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    next_scores = tie_groups.select(
        (last_position + 1).alias("first"), F.col("score").alias("next_score")
    )
    block_ids = F.sequence(
        floor_div(first_position, _TIE_BLOCK), floor_div(last_position, _TIE_BLOCK)
    )
    tie_blocks = tie_groups.join(next_scores, "first", "left").withColumn(
        "block", F.explode(block_ids)
    )

    gap = F.when(
        position == first_position, F.col("next_score") - F.col("score")
    ).otherwise(0)
    return (
        ranked.withColumn("block", floor_div(position, _TIE_BLOCK))
        .join(tie_blocks, ["score", "block"])
        .select(
            "user_id",
            "position",
            "username",
            "score",
            gap.cast(SCORE_TYPE).alias("gap_to_next"),
            ((F.col("players") - last_position) / F.col("players")).alias(
                "share_below"
            ),
        )
    )


def score_concentration(
    spark: SparkSession,
    data_dir: str,
    contest: Contest = MAIN_CONTEST,
    bands: int = 100,
) -> DataFrame:
    """Aggregate total score and its bonus component over equal-sized rank bands of contenders."""
    players = get_contenders(Tables(spark, data_dir), contest).drop("username")
    ranked = with_row_number(players, board_order(), total="field")
    band = (floor_div((F.col("position") - 1) * bands, F.col("field")) + 1).cast("int")
    totals = ranked.groupBy(band.alias("band")).agg(
        F.count("*").alias("players"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.sum("score").alias("total_score"),
        F.sum(F.col("score") - F.col("purple")).alias("bonus_score"),
    )
    running_window = Window.orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_total, grand_total = (
        F.sum("total_score").over(window) for window in (running_window, full_window)
    )
    return totals.withColumn(
        "cumulative_share", F.try_divide(running_total.cast("double"), grand_total)
    )


def daily_standings(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Return the leaderboard at the end of each contest day, with day-over-day rank changes."""
    tables = Tables(spark, data_dir)
    spans = score_by_period(tables.events, DAY, contest)
    daily_scores = filter_allowed_players(
        spans, tables.accounts, tables.deny_list, contest
    ).withColumn("contest_day", F.explode(F.sequence("first_period", "last_period")))
    ranked = rank_players(daily_scores, contest.board_size, ["contest_day"])
    previous_day_window = (
        Window.partitionBy("user_id").orderBy("contest_day").rangeBetween(-1, -1)
    )
    return ranked.select(
        "contest_day",
        "rank",
        "user_id",
        "score",
        F.max("rank").over(previous_day_window).alias("previous_rank"),
    ).withColumn("moved_up", F.col("previous_rank") - F.col("rank"))


def hourly_prize_cutoff(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Return the scores needed to lead, win a prize and make the board at the end of each hour."""
    tables = Tables(spark, data_dir)
    spans = score_by_period(tables.events, HOUR, contest)
    allowed_spans = filter_allowed_players(
        spans, tables.accounts, tables.deny_list, contest
    )
    positions = {
        "top_score": 1,
        "prize_score": contest.last_paid_rank,
        "board_score": contest.board_size,
    }
    hours = spark.range(1, contest.periods(HOUR) + 1, numPartitions=1).toDF("period")
    return hours.join(
        compute_scores_at_positions(allowed_spans, positions), "period", "left"
    ).select(
        period_start(F.col("period"), HOUR, contest.starts_at).alias("hour_end"),
        coalesce_zero("players").alias("players"),
        *positions,
    )


def compute_scores_at_positions(
    spans: DataFrame, positions: Mapping[str, int]
) -> DataFrame:
    """Compute the player count and the exact score at each of ``positions``, per ``period``.

    ``spans`` holds rows from `score_by_period`. Exploding every player into every period would
    multiply the row count, so a histogram first locates the score band containing each position,
    and only the scores in those bands are expanded.
    """
    banded = spans.withColumn("band", log_bucket(F.col("score"), steps=16))
    span_counts = pin(
        banded.groupBy("band", "score", "first_period", "last_period").count()
    )
    count = F.col("count")

    start_delta = F.struct(F.col("first_period").alias("period"), count.alias("count"))
    end_delta = F.struct(
        (F.col("last_period") + 1).alias("period"), (-count).alias("count")
    )
    band_window = Window.partitionBy("band").orderBy("period")
    histogram = (
        span_counts.select("band", F.inline(F.array(start_delta, end_delta)))
        .groupBy("band", "period")
        .agg(F.sum(count).alias("count"))
        .withColumns(
            {
                "count": F.sum(count).over(band_window),
                "until": F.lead("period").over(band_window),
            }
        )
        .filter(count > 0)
        .withColumn("period", F.explode(F.sequence("period", F.col("until") - 1)))
    )

    period_window = Window.partitionBy("period")
    target_positions = F.lit(list(positions.values()))
    players_above = F.sum(count).over(period_window.orderBy(F.desc("band"))) - count
    target_bands = (
        histogram.withColumns(
            {"above": players_above, "players": F.sum(count).over(period_window)}
        )
        .filter(
            F.exists(
                target_positions,
                lambda position: (position - F.col("above")).between(1, count),
            )
        )
        .select("period", "band", "above", "players")
    )

    # Safe to broadcast: at most one row per period and position.
    score_counts = (
        span_counts.join(F.broadcast(target_bands), "band")
        .filter("period BETWEEN first_period AND last_period")
        .groupBy(*target_bands.columns, "score")
        .agg(F.sum(count).alias("count"))
    )
    top_scores = top_n(
        score_counts,
        [F.desc("score")],
        max(positions.values()),
        "level",
        ["period", "band"],
    )
    score_window = Window.partitionBy("period", "band").orderBy(F.desc("score"))
    cumulative_counts = top_scores.withColumn(
        "reached", F.col("above") + F.sum(count).over(score_window)
    )
    return cumulative_counts.groupBy("period", "players").agg(
        *(
            F.max(F.when(F.col("reached") >= position, F.col("score"))).alias(name)
            for name, position in positions.items()
        )
    )


def score_timeline(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Return each player's running score and score gain at each timestamp with a counted event."""
    events = counted_events(Tables(spark, data_dir).events, contest)
    timestamp_totals = events.groupBy("user_id", "created_at").agg(*metric_sums())
    timeline = compute_running_scores(
        timestamp_totals, ["created_at"], contest.bonus_rate
    )
    return timeline.select("user_id", "created_at", *METRICS, "gain")
