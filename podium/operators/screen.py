"""A blocked Bloom filter over user ids, stored as a DataFrame to scale beyond one machine.

Each id sets a few bits in a single 64-bit word. Building the filter therefore takes one
aggregation, and probing it takes one equi-join on the word index.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word and its index take 12 bytes, or 3 per id, for a false positive rate of about 0.4%.
_IDS_PER_WORD = 4
_BITS_PER_ID = 6
_SPARE_WORDS = 8


def build_bloom_filter(ids: DataFrame) -> DataFrame:
    """Build a Bloom filter from distinct ``user_id`` values, as rows of ``word`` and ``bits``.

    The row with the highest index is an empty sentinel that only records the number of words.
    """
    num_words = ids.count() // _IDS_PER_WORD + _SPARE_WORDS
    masks = ids.select(_word_index(num_words).alias("word"), _bit_mask().alias("bits"))
    sentinel = ids.sparkSession.range(num_words, num_words + 1, numPartitions=1).select(
        F.col("id").cast(masks.schema["word"].dataType).alias("word"),
        F.lit(0).alias("bits"),
    )
    return (
        masks.unionByName(sentinel).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    )


def apply_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``flagged``, which is true for every id in the filter and for a few false positives."""
    num_words = bloom_filter.agg(F.max("word")).first()[0]
    might_contain = F.col("bits").bitwiseAND(_bit_mask()).eqNullSafe(_bit_mask())
    joined = df.withColumn("word", _word_index(num_words)).join(
        bloom_filter, "word", "left"
    )
    return joined.select(*df.columns, might_contain.alias("flagged"))


def _word_index(num_words: int) -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(num_words)).cast(
        "int" if num_words < 2**31 else "bigint"
    )


def _bit_mask() -> Column:
    hash_sql = "xxhash64('bits', user_id)"
    bits = (
        F.expr(f"shiftleft(1L, int(({hash_sql} >>> {6 * i}) & 63))")
        for i in range(_BITS_PER_ID)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
