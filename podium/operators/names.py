"""Display name matching: substring search and fuzzy matching within edit distance 1.

Both use equi-joins on parts of the names to avoid a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.numbers import floor_div
from podium.functions.text import upper_case
from podium.operators.joins import BROADCAST_ROWS

# Names are indexed by all their n-grams up to this length. A longer query is looked up by its
# first n-gram and then compared in full.
_NGRAM_LENGTH = 16

# Maximum number of segments per name. A fuzzy match may differ in one segment.
_NUM_SEGMENTS = 16


def search_players(ranked: DataFrame, query: str) -> DataFrame:
    """Keep rows whose name contains the literal ``query``, ignoring case. Ranks are preserved."""
    return ranked.filter(
        upper_case(F.col("username")).contains(upper_case(F.lit(query)))
    )


def search_key(query: Column) -> Column:
    """Normalize a search query for matching. Null is treated as an empty string."""
    return upper_case(F.coalesce(query, F.lit("")))


def match_searches(queries: DataFrame, ranked: DataFrame) -> DataFrame:
    """Join each distinct `search_key` in the ``needle`` column to every row that it matches."""
    names = ranked.withColumn("haystack", upper_case(F.col("username")))
    # The lookahead extracts the n-gram starting at each character in one pass over the name.
    ngrams = F.regexp_extract_all(
        "haystack", F.lit(rf"(?s)(?=(.{{1,{_NGRAM_LENGTH}}})).")
    )
    index = (
        names.select(
            "rank", F.explode(F.array_union(ngrams, F.lit([""]))).alias("start")
        )
        .selectExpr(
            "*", "explode(sequence(least(length(start), 1), length(start))) AS size"
        )
        .selectExpr("rank", "left(start, size) AS gram")
    )
    # Spark would estimate the index size from the leaderboard's, but names can have any length.
    [max_ngrams] = names.selectExpr(
        f"sum(length(haystack) * {_NGRAM_LENGTH} + 1)"
    ).first()
    strategy = "broadcast" if (max_ngrams or 0) <= BROADCAST_ROWS else "merge"
    return (
        queries.withColumn("gram", F.left("needle", F.lit(_NGRAM_LENGTH)))
        .join(index.distinct().hint(strategy), "gram")
        .join(names, "rank")
        .filter(F.col("haystack").contains(F.col("needle")))
        .select("needle", *ranked.columns)
    )


def fuzzy_join_names(probes: DataFrame, names: DataFrame) -> DataFrame:
    """Join rows whose ``probe`` and ``name`` are within edit distance 1, adding ``edits``.

    An edit inserts, deletes or replaces one code point. It falls within one segment of the name,
    so the text before and after that segment is a prefix and a suffix of the probe. A hash of the
    two serves as the blocking key, and only the resulting candidate pairs are compared. Neither
    input may contain duplicate rows or empty strings.
    """
    probe, name = F.col("probe"), F.col("name")
    name_lengths = F.sequence(
        F.greatest(F.length(probe) - 1, F.lit(1)), F.length(probe) + 1
    )
    probe_keys = _with_segment_keys(
        probes.withColumn("_size", F.explode(name_lengths)), probe
    )
    name_keys = _with_segment_keys(names.withColumn("_size", F.length(name)), name)
    pairs = name_keys.join(probe_keys, "_key").withColumn(
        "edits", F.levenshtein(probe, name, 1)
    )
    return pairs.filter("edits >= 0").drop("_key").distinct()


def _with_segment_keys(df: DataFrame, text: Column) -> DataFrame:
    """Return one row per segment of a name of length ``_size``, keyed by the surrounding text."""
    size = F.col("_size").cast("bigint")
    segment = F.col("_segment")
    num_segments = F.least(size, F.lit(_NUM_SEGMENTS))
    left_len = floor_div(size * segment, num_segments).cast("int")
    right_len = (size - floor_div(size * (segment + 1), num_segments)).cast("int")
    return (
        df.withColumn("_segment", F.explode(F.sequence(F.lit(0), num_segments - 1)))
        .withColumn(
            "_key",
            F.xxhash64(size, segment, F.left(text, left_len), F.right(text, right_len)),
        )
        .drop("_size", "_segment")
    )
