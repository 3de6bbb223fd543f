"""Row numbers, running totals and exact quantiles for groups that may be too large for one task.

A window function sends each whole group to one task. These operators instead range-partition the
rows into roughly equal partitions, so a large group spans many of them. Each partition is processed
independently, then adjusted by an offset (one row per partition) for the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.numbers import log_bucket, coalesce_zero
from podium.operators.joins import SaltedRows, get_shuffle_partitions
from podium.sources.scratch import pin

SortOrder = Sequence[Column | str]


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order``. Aggregates map-side."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    last = F.max_by(values, F.struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, "_last.*")


def with_row_number(
    df: DataFrame, order: SortOrder, name: str = "position", total: str | None = None
) -> DataFrame:
    """Add a global 1-based row number. If ``total`` is set, add the row count under that name."""
    # Materialized because the range bounds are sampled, and both readers must see the same ones.
    partitioned = pin(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    # From here to the broadcast there is only one row per partition.
    sizes = partitioned.groupBy("_slice").agg(
        F.count("*").alias("rows"), F.min("_row").alias("first")
    )
    window = Window.orderBy("_slice")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = sizes.select(
        "_slice",
        (F.sum("rows").over(window) - F.col("rows") - F.col("first") + 1).alias(
            "_shift"
        ),
        *([F.sum("rows").over(full_window).alias(total)] if total else []),
    )
    return (
        partitioned.join(F.broadcast(offsets), "_slice")
        .withColumn(name, F.col("_row") + F.col("_shift"))
        .drop("_slice", "_row", "_shift")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sums: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and lagged values within each group of ``keys``.

    ``sums`` and ``previous`` both map output column names to source column names. ``order`` must
    be unique within each group. Nulls count as 0 in sums.
    """
    sums, previous = sums or {}, previous or {}
    window = Window.partitionBy("_slice", *keys).orderBy(*order)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partitioned = pin(
        df.repartitionByRange(*keys, *order)
        .withColumn("_slice", F.spark_partition_id())
        # Keep one range partition per task. The window's own shuffle would hash several together.
        .repartitionById(get_shuffle_partitions(df), "_slice")
        .select(
            "*",
            F.row_number().over(window).alias("_row"),
            F.lead(F.lit(False), default=True).over(window).alias("_ends_group"),
            *(
                F.sum(coalesce_zero(source)).over(running).alias(name)
                for name, source in sums.items()
            ),
            *(
                F.lag(source).over(window).alias(name)
                for name, source in previous.items()
            ),
        )
    )

    # Only a partition's last group can continue in the next, so one row per partition is broadcast.
    state = F.struct(
        *keys, *sums, *(F.col(src).alias(name) for name, src in previous.items())
    )
    last_rows = (
        partitioned.filter("_ends_group")
        .groupBy("_slice")
        .agg(F.max_by(state, F.struct(*keys, "_row")).alias("tail"))
        .select("_slice", "tail.*")
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_state = F.struct(
        *keys, *(F.sum(n).over(group_window).alias(n) for n in sums), *previous
    )
    carryovers = last_rows.select(
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice"),
        carry_state.alias("_carry"),
    )

    carry = F.col("_carry")
    for key in keys:
        carry = F.when(F.col("_carry")[key].eqNullSafe(F.col(key)), carry)
    adjusted = {name: F.col(name) + coalesce_zero(carry[name]) for name in sums}
    for name in previous:
        adjusted[name] = F.when(F.col("_row") == 1, carry[name]).otherwise(F.col(name))
    return (
        partitioned.join(F.broadcast(carryovers), "_slice", "left")
        .withColumns(adjusted)
        .drop("_slice", "_row", "_ends_group", "_carry")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, Fraction],
    **conditions: Column,
) -> DataFrame:
    """Return the values at ascending ranks ``ceil(quantile * n)`` for each group of n rows.

    The first pass builds a histogram with narrow buckets. The second sorts only the buckets that
    contain a target rank, so ``df`` is read twice but never fully shuffled. The keys and the value
    must be non-null. The first pass also counts the rows that match each of ``conditions``.
    """
    bucketed = df.withColumn("_band", log_bucket(F.col(value), steps=256))
    window = Window.partitionBy(*keys)
    row_count = F.col("_rows")
    count_exprs = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    buckets = bucketed.groupBy(*keys, "_band").agg(
        F.count("*").alias("_rows"), *count_exprs
    )
    buckets = buckets.withColumns(
        {
            "_below": F.sum(row_count).over(window.orderBy("_band")) - row_count,
            "_n": F.sum(row_count).over(window),
            **{name: F.sum(name).over(window) for name in conditions},
        }
    )
    ranks_sql = ", ".join(
        f"(_n * {q.numerator} + {q.denominator - 1}) div {q.denominator} - _below"
        for q in quantiles.values()
    )
    buckets = buckets.withColumn("_places", F.expr(f"array({ranks_sql})"))
    has_target = F.exists("_places", lambda rank: rank.between(1, row_count))
    target_buckets = pin(
        buckets.filter(has_target).select(*keys, "_band", "_places", *conditions)
    )
    num_buckets = target_buckets.count()

    values = SaltedRows(bucketed.select(*keys, "_band", value), *keys, "_band")
    candidates = values.join(
        target_buckets.select(*keys, "_band"), most_rows=num_buckets
    )
    counts = candidates.groupBy(*keys, "_band", value).count()
    cumulative = with_running_totals(
        counts, [*keys, "_band"], [value], sums={"_reached": "count"}
    )
    quantile_values = (
        SaltedRows(cumulative, *keys, "_band")
        .join(target_buckets, most_rows=num_buckets)
        .selectExpr("*", "posexplode(_places) AS (_quantile, _place)")
        .filter("_place > _reached - count AND _place <= _reached")
        .groupBy(*keys, *conditions)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_quantile", value))).alias(
                "_found"
            )
        )
    )
    quantile_exprs = (
        f"_found[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return quantile_values.selectExpr(*keys, *conditions, *quantile_exprs)
