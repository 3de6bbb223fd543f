"""Join helpers for skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
which is not the case when joining to an aggregate. These helpers do not rely on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum row count for explicitly broadcasting a narrow table.
BROADCAST_ROWS = 500_000

# Minimum row count of a hot key. One task can handle a smaller key, whatever its share of the data.
HOT_KEY_ROWS = 50_000

# Maximum number of items that Spark's frequent-items sketch can track.
_SKETCH_CAPACITY = 1_000_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = df.sparkSession.conf
    initial = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """Add a broadcast hint if the guaranteed row bound is small enough; otherwise defer to Spark."""
    return F.broadcast(df) if most_rows <= BROADCAST_ROWS else df


class SaltedRows:
    """The skewed side of one or more salted joins on ``keys`` to tables with one row per key.

    Hot keys are detected in one pass with a frequent-items sketch, so ``df`` should be cheap to
    reread. A hot key's rows are spread across all shuffle partitions, and its matching row is
    replicated to each. The detection pass is skipped if ``most_rows``, an upper bound on the row
    count, is small, or if precomputed per-key row ``counts`` are provided.
    """

    def __init__(
        self,
        df: DataFrame,
        *keys: str,
        most_rows: int | None = None,
        counts: DataFrame | None = None,
    ) -> None:
        self._rows = df
        self._keys = list(keys)
        self._counts = counts
        self._hot = [] if most_rows is not None and most_rows < HOT_KEY_ROWS else None

    def join(
        self, other: DataFrame, how: str = "inner", most_rows: int | None = None
    ) -> DataFrame:
        """Run an inner, left, semi or anti join. ``most_rows`` is an optional bound on ``other``."""
        if most_rows is not None and most_rows <= BROADCAST_ROWS:
            return self._rows.join(F.broadcast(other), self._keys, how)
        if self._hot is None:
            self._hot = self._find_hot_keys()
        if not self._hot:
            return self._rows.join(other, self._keys, how)

        num_partitions = get_shuffle_partitions(other)
        num_salts = F.when(
            F.xxhash64(*self._keys).isin(self._hot), num_partitions
        ).otherwise(1)
        # The partition id spreads out exact duplicates. Unlike a random salt, it is stable on retry.
        salt = F.pmod(F.hash("*", F.spark_partition_id()), num_salts)
        replicated = other.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        salted = self._rows.withColumn("_salt", salt)
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")

    def _find_hot_keys(self) -> list[int]:
        # At most 4 * partitions keys can each hold a quarter of an average partition's rows.
        max_tracked = min(16 * get_shuffle_partitions(self._rows), _SKETCH_CAPACITY)
        if self._counts is not None:
            hot_keys = self._counts.filter(F.col("count") >= HOT_KEY_ROWS).orderBy(
                F.desc("count")
            )
            hashes = hot_keys.limit(max_tracked // 4).select(F.xxhash64(*self._keys))
            return [key_hash for (key_hash,) in hashes.collect()]
        sketch_args = F.lit(max_tracked // 4), F.lit(max_tracked)
        top_keys = F.call_function(
            "approx_top_k", F.xxhash64(*self._keys), *sketch_args
        )
        [counts] = self._rows.agg(top_keys).first()
        return [key_hash for key_hash, row_count in counts if row_count >= HOT_KEY_ROWS]
