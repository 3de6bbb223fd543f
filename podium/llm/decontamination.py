"""Benchmark decontamination: detect and drop training documents that contain benchmark items.

Each task splits its documents into shards and builds a word-level suffix array for each. Every
suffix of every item is then binary-searched in every shard, so no document text is shuffled. The
benchmark is broadcast in blocks of about ``block_bytes``, with one document scan per block.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null and
empty texts have no words. Positions and lengths are measured in words, and positions are 0-based.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.arrays import merge_spans, offsets_to_parent_indices, concat_ranges
from podium.llm.suffixes import (
    search_suffix_array,
    suffix_array,
    concat_with_terminators,
)
from podium.llm.tasks import (
    Batches,
    OutputBatches,
    list_array,
    map_batches,
    chunk_text_batches,
)
from podium.llm.text import (
    PUNCTUATION_TABLE,
    TokenizedTexts,
    document_key,
    to_keyed_rows,
    split_words,
    text_bytes,
)
from podium.operators.columns import union_batches
from podium.operators.joins import broadcast_if_small
from podium.sources.scratch import stage

SHARD_BYTES = 2**22
BLOCK_BYTES = 2**22


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 8,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each item suffix's longest exact match of at least ``min_words`` words in any document.

    Returns ``item_id`` as a string, ``item_start``, ``length``, ``doc_id`` and ``doc_start``. If
    several matches tie for longest, only one is returned.
    """

    def extract_matches(shard: _ShardMatches) -> dict:
        indices = np.flatnonzero(shard.matched >= max(min_words, 1))
        rows, starts = shard.locate(shard.match_starts[indices])
        return {
            "item_id": shard.item_ids.take(shard.items[indices]),
            "item_start": shard.item_starts[indices],
            "length": shard.matched[indices],
            "doc_id": shard.docs["doc_id"].take(rows),
            "doc_start": starts,
        }

    schema = "item_id string, item_start int, length int, doc_id bigint, doc_start int"
    matches = _search_shards(
        docs, benchmark, extract_matches, schema, shard_bytes, block_bytes
    )
    longest_match = F.expr(
        "min(struct(-length AS shortfall, doc_id, doc_start)) AS best"
    )
    columns = (
        "item_id",
        "item_start",
        "-best.shortfall length",
        "best.doc_id",
        "best.doc_start",
    )
    return (
        matches.groupBy("item_id", "item_start").agg(longest_match).selectExpr(*columns)
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_overlap: Fraction = Fraction(1, 20),
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Measure each document's n-gram overlap with the benchmark.

    A word is a hit if it is part of a match of ``window`` consecutive words of an item, or of an
    entire shorter item. Returns ``doc_id``, the text's ``digest``, ``n_words``, ``n_hit``, the
    ``spans`` matched by each item, the sorted ``item_ids`` as strings, and ``contaminated``, which
    is true if there are hits and they make up at least the fraction ``min_overlap`` of all words.

    Rows are deduplicated by id and text, and a null id is treated like any other id. Items with a
    null id produce hits but are omitted from ``item_ids``. A text longer than a shard is still
    indexed in full. Other columns are ignored. An empty benchmark gives no hits, and empty ``docs``
    gives empty output.
    """

    def extract_spans(shard: _ShardMatches) -> dict:
        items, starts, ends = shard.covered(window)
        order = np.argsort(starts, kind="stable")
        rows, local_starts = shard.locate(starts[order])
        columns = [
            local_starts,
            local_starts + (ends - starts)[order],
            shard.item_ids.take(items[order]),
        ]
        spans = pa.StructArray.from_arrays(columns, ["start", "end", "item_id"])
        return {
            "doc_id": shard.docs["doc_id"],
            "digest": shard.docs["digest"],
            "n_words": np.diff(shard.doc_starts) - 1,
            "spans": list_array(
                spans, np.searchsorted(rows, np.arange(len(shard.docs) + 1))
            ),
        }

    spans_field = "spans array<struct<start: bigint, end: bigint, item_id: string>>"
    schema = f"doc_id bigint, digest binary, n_words bigint, {spans_field}"
    matches = _search_shards(
        docs, benchmark, extract_spans, schema, shard_bytes, block_bytes
    )
    merged = matches.groupBy("doc_id", "digest", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans")))).alias("spans")
    )
    hit_count_sql = """aggregate(spans, named_struct('words', 0L, 'reach', 0L), (seen, span) ->
        named_struct(
            'words', seen.words + greatest(span.end - greatest(span.start, seen.reach), 0),
            'reach', greatest(span.end, seen.reach))).words"""
    meets_threshold = (
        F.col("n_hit") * min_overlap.denominator
        >= F.col("n_words") * min_overlap.numerator
    )
    return merged.withColumn("n_hit", F.expr(hit_count_sql)).withColumns(
        {
            "item_ids": F.array_sort(
                F.array_distinct(F.array_compact("spans.item_id"))
            ),
            "contaminated": (F.col("n_hit") > 0) & meets_threshold,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Drop the rows that `measure_contamination` flags as contaminated with the given options.

    All columns are preserved, and the remaining rows are not deduplicated.
    """
    report = measure_contamination(docs, benchmark, **options)
    flagged_keys = stage(
        report.filter("contaminated").select(F.struct("doc_id", "digest").alias("key"))
    )
    keyed_docs = to_keyed_rows(docs, document_key())
    return keyed_docs.join(
        broadcast_if_small(flagged_keys, flagged_keys.count()), "key", "left_anti"
    ).select("row.*")


class _ShardMatches:
    """A shard's suffix array and the longest match of every item suffix within that shard."""

    def __init__(
        self, docs: pa.RecordBatch, item_ids: pa.Array, item_words: TokenizedTexts
    ) -> None:
        self.docs, self.item_ids = docs, item_ids
        vocabulary, codes, offsets = split_words(docs["text"], PUNCTUATION_TABLE)
        self.doc_starts = offsets + np.arange(len(offsets))
        self._text = concat_with_terminators(codes, offsets)
        self._order = suffix_array(self._text)

        symbols = pc.add(
            pc.index_in(item_words.vocabulary, vocabulary), len(docs)
        ).fill_null(-1)
        self._patterns = np.append(symbols.to_numpy()[item_words.codes], -1)
        suffixes = np.arange(len(item_words.codes))
        self.items = offsets_to_parent_indices(item_words.offsets)
        self.item_starts = suffixes - item_words.offsets[self.items]
        self._item_lengths = np.diff(item_words.offsets)[self.items]

        insertion_points, left_lcp, right_lcp = self._bisect(
            suffixes, self._item_lengths - self.item_starts
        )
        self.matched = np.maximum(left_lcp, right_lcp)
        self.match_starts = self._order.take(
            insertion_points - (left_lcp > right_lcp), mode="clip"
        )

    def covered(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item, start and end of each maximal span covered by one item's n-grams."""
        min_lengths = np.minimum(self._item_lengths, window)
        hits = np.flatnonzero(self.matched >= min_lengths)
        low, high = (
            self._bisect(hits, min_lengths[hits], upper_bound)[0]
            for upper_bound in (False, True)
        )
        # Deduplicate n-grams within an item so that their occurrences are expanded only once.
        ngrams = np.unique(
            np.stack([self.items[hits], low, high - low, min_lengths[hits]]), axis=1
        )
        items, low, occurrences, lengths = ngrams
        # Offset each item into a disjoint range so that spans of different items are never merged.
        starts = self._order[concat_ranges(low, occurrences)] + len(
            self._text
        ) * items.repeat(occurrences)
        starts, ends = merge_spans(starts, starts + lengths.repeat(occurrences))
        return (
            starts // len(self._text),
            starts % len(self._text),
            ends % len(self._text),
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to document row indices and positions within those documents."""
        rows = np.searchsorted(self.doc_starts, positions, side="right") - 1
        return rows, positions - self.doc_starts[rows]

    def _bisect(
        self, starts: np.ndarray, lengths: np.ndarray, upper_bound: bool = False
    ) -> tuple:
        return search_suffix_array(
            self._text, self._order, self._patterns, starts, lengths, upper_bound
        )


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    extract_results: Callable[[_ShardMatches], Mapping[str, object]],
    schema: str,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    texts = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    total_bytes = items.selectExpr(
        "sum(length(text) + coalesce(length(item_id), 0) + 8)"
    ).first()[0]
    num_blocks = max(math.ceil((total_bytes or 0) / block_bytes), 1)

    def search_block(block_id: int) -> DataFrame:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        broadcast_block = docs.sparkSession.sparkContext.broadcast(
            block.distinct().toArrow()
        )

        def search_partition(batches: Batches) -> OutputBatches:
            item_ids, item_texts = (
                column.combine_chunks() for column in broadcast_block.value.columns
            )
            item_words = split_words(item_texts, PUNCTUATION_TABLE)
            for shard in chunk_text_batches(batches, shard_bytes):
                yield extract_results(_ShardMatches(shard, item_ids, item_words))

        return map_batches(texts.select("key.*", "text"), search_partition, schema)

    return union_batches([search_block(block_id) for block_id in range(num_blocks)])
