"""Prize schedule cleaning, validation and payout assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.numbers import clean_number, coalesce_zero
from podium.functions.reuse import reusable
from podium.operators.ordered import keep_last_per_key

USD = "decimal(18,2)"
USD_TOTAL_TYPE = "decimal(38,2)"


def clean_schedule(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Parse raw prize lines into one typed prize per rank and group of ``keys``.

    Lines whose rank is not a positive integer are dropped, duplicate ranks keep the last line,
    and unparseable or overflowing amounts become 0.
    """
    # The inline generator blocks predicate pushdown to where the cells are split, which would
    # repeat that parsing for every reference to the rank.
    prizes = (
        lines.select(
            *keys, F.inline(F.array(F.struct(*_parse_prize_columns()))), "line_no"
        )
        .filter("rank >= 1 AND rank = try_cast(rank AS INT)")
        .withColumn("rank", F.expr("try_cast(rank AS INT)"))
    )
    return keep_last_per_key(prizes, [*keys, "rank"], ["line_no"])


def assign_prizes(
    ranked: DataFrame,
    schedule: DataFrame,
    last_paid_rank: Column | int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``tokens`` and ``usd`` by rank, using 0 past the last paid rank and in schedule gaps."""
    join_keys = [*keys, "rank"]
    is_paid = F.col("rank") <= last_paid_rank
    return ranked.join(
        schedule.select(*join_keys, "tokens", "usd"), join_keys, "left"
    ).withColumns(
        {
            name: coalesce_zero(F.when(is_paid, F.col(name)))
            for name in ("tokens", "usd")
        }
    )


def prize_sum_exprs(prefix: str = "", only: Column | bool = True) -> list[Column]:
    """Return sums of ``tokens`` and ``usd``, aliased with ``prefix``. Both are 0 for empty input."""
    tokens, usd = (
        coalesce_zero(F.sum(F.when(F.lit(only), F.col(name))))
        for name in ("tokens", "usd")
    )
    return [
        tokens.alias(f"{prefix}tokens"),
        usd.cast(USD_TOTAL_TYPE).alias(f"{prefix}usd"),
    ]


def compute_pool_totals(
    schedule: DataFrame, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Return one row reconciling a schedule's paid ranks with the advertised pool and rate."""
    pool = contest.pool
    totals = schedule.filter(F.col("rank") <= contest.last_paid_rank).agg(
        F.count("*").alias("ranks"),
        (contest.last_paid_rank - F.count("*")).alias("missing_ranks"),
        *prize_sum_exprs("total_"),
        F.count_if(F.col("usd") != F.col("tokens") * F.lit(pool.usd_per_token)).alias(
            "off_rate"
        ),
    )
    return totals.select(
        "*",
        (F.col("total_tokens") - pool.tokens).alias("tokens_gap"),
        (F.col("total_usd") - F.lit(pool.usd)).cast(USD_TOTAL_TYPE).alias("usd_gap"),
    )


@reusable
def _parse_prize_columns() -> tuple[Column, ...]:
    rank, tokens, usd = (
        clean_number(F.col(f"{name}_text")) for name in ("rank", "tokens", "usd")
    )
    return (
        rank.alias("rank"),
        coalesce_zero(F.round(tokens).try_cast("bigint")).alias("tokens"),
        coalesce_zero(usd.try_cast(USD)).alias("usd"),
    )
