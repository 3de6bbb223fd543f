"""Exact substring deduplication across documents, using the Burrows-Wheeler transform (BWT).

A byte is removed if it lies in a window of ``min_length`` bytes that also occurs in a document with
a smaller id. The corpus is too large to index in one task, so it is sharded by content such that
identical windows always land in the same shard:

1. A window's *minimizer* is the smallest hash among its substrings of a given length. Identical
   windows have the same minimizer, so a window whose long minimizer occurs in no other text is
   pruned before sharding.
2. Adjacent windows with the same short minimizer form a *piece*, which is routed to that
   minimizer's shard. Identical pieces are deduplicated, keeping the smallest id.
3. Each shard's BWT is used to compute longest common prefixes (LCP) up to ``min_length``.
   Suffixes whose LCP reaches that limit start with the same window, and the smallest id among
   them is the window's *owner*.

Hashes only determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    sliding_uint64,
    merge_spans,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    runs,
    mix64,
)
from podium.llm.frequencies import (
    SHARD_BYTES,
    FrequencyLookup,
    deduplicate_texts,
    distinct_per_text,
    map_with_frequencies,
)
from podium.llm.suffixes import bounded_lcp, suffix_array, concat_with_terminators
from podium.llm.tasks import (
    Batches,
    OutputBatches,
    binary_array,
    flatten_binary,
    list_array,
    map_batches,
    map_shards,
)
from podium.llm.text import digest, document_key, text_bytes
from podium.operators.joins import SaltedRows
from podium.sources.scratch import Workspace, stage, workspace

_MAX_DOC_ID = 2**63 - 1
_WINDOWS_PER_PIECE = 64
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    index_bytes: int = 2**20,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    Spans are maximal, half-open ranges of zero-based UTF-8 byte offsets, so they can split a
    character. Windows are matched against the original input and never cross document boundaries.
    Duplicates within a document, or between rows with the same id, are retained. Null text is
    treated as empty and a null id as the largest id. Long texts are not truncated, other columns
    are ignored, and empty input produces empty output.

    Each task indexes about ``index_bytes`` at a time and needs roughly 100x that much memory.
    """
    with workspace(docs.sparkSession, "substring-dedup") as work:
        texts_df = deduplicate_texts(docs, work)
        pieces_df = map_with_frequencies(
            texts_df,
            work,
            partial(_fingerprints, min_length),
            partial(_extract_candidate_pieces, min_length),
            "text_id bigint, doc_id bigint, start int, route bigint, piece binary",
            shard_bytes,
        )
        text_keys_df = work.stage(
            texts_df.select("text_id", F.struct("doc_id", "digest").alias("key"))
        )
        work.release(texts_df)

        owners_df = _assign_window_owners(pieces_df, min_length, index_bytes, work)
        occurrences_df = pieces_df.select(
            "text_id", "doc_id", "start", digest(F.col("piece")).alias("name")
        )
        duplicates_df = (
            SaltedRows(occurrences_df, "name").join(owners_df).filter("owner < doc_id")
        )
        span_expr = f"struct(start + skip AS start, start + skip + windows + {min_length - 1} AS end)"
        spans_df = duplicates_df.groupBy("text_id").agg(
            F.expr(f"collect_list({span_expr}) AS spans")
        )
        merged_df = map_batches(
            spans_df, _merge_span_batches, f"text_id bigint, spans {_SPANS_TYPE}"
        )
        doc_spans_df = text_keys_df.join(merged_df, "text_id", "left")
        doc_spans_df = stage(
            doc_spans_df.selectExpr("key", "coalesce(spans, array()) AS spans")
        )

    # If an earlier document has the same text, every window in the row is a duplicate.
    full_span_expr = f"if(length(text) < {min_length}, array(), array(struct(0 start, length(text) end)))"
    docs_df = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    docs_df = docs_df.join(doc_spans_df.hint("shuffle_hash"), "key", "left")
    docs_df = docs_df.selectExpr(
        "key.doc_id", "text", f"coalesce(spans, {full_span_expr}) AS spans"
    )
    gaps_expr = """zip_with(array_prepend(spans.end, 0), array_append(spans.start, length(text)),
        (first, last) -> string(substring(text, first + 1, last - first)))"""
    kept_expr = f"binary(array_join({gaps_expr}, '')) AS kept"
    return docs_df.selectExpr(
        "doc_id", "bigint(length(text)) AS n_bytes", "spans", kept_expr
    )


def _minimizers(data: bytes, window: int, ngram_length: int) -> np.ndarray:
    """Return the minimum hash over the ``ngram_length``-byte substrings of each window."""
    if len(data) < window:
        return np.zeros(0, np.uint64)
    block_hashes = mix64(sliding_uint64(data) >> 8 * max(8 - ngram_length, 0))
    hashes = np.zeros(len(data) - ngram_length + 1, np.uint64)
    for start in (*range(0, ngram_length - 8, 8), max(ngram_length - 8, 0)):
        hashes *= GOLDEN_RATIO_64
        hashes += block_hashes[start : start + len(hashes)]
    width, target_width = 1, window - ngram_length + 1
    while step := min(width, target_width - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _minimizer_runs(
    data: bytes, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return start, size and fingerprint for each run of a text's windows sharing a long minimizer."""
    minimizers = _minimizers(data, window, math.ceil(0.64 * window))
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_run_start = run_start_mask(minimizers)
    for boundaries in (offsets, start_limits):
        is_run_start[boundaries[boundaries < len(minimizers)]] = True
    starts = np.flatnonzero(is_run_start)
    counts = np.diff(starts, append=len(minimizers))
    within_text = (
        starts < start_limits[np.searchsorted(offsets, starts, side="right") - 1]
    )
    return (
        starts[within_text],
        counts[within_text],
        mix64(minimizers[starts[within_text]]),
    )


def _fingerprints(window: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary(texts)
    starts, _, fingerprints = _minimizer_runs(data, offsets, window)
    return distinct_per_text(fingerprints, np.searchsorted(starts, offsets))[:2]


def _extract_candidate_pieces(
    window: int, texts: pa.RecordBatch, frequency: FrequencyLookup
) -> dict:
    data, offsets = flatten_binary(texts["text"])
    starts, counts, fingerprints = _minimizer_runs(data, offsets, window)
    is_shared = frequency(fingerprints) > 1
    positions = concat_ranges(starts[is_shared], counts[is_shared])
    row_indices = (
        np.searchsorted(offsets, starts[is_shared], side="right") - 1
    ).repeat(counts[is_shared])

    routing_keys = _minimizers(data, window, math.ceil(0.24 * window))[positions]
    _, run_lengths = runs(
        row_indices, routing_keys, positions - np.arange(len(positions))
    )
    piece_starts = np.flatnonzero(
        concat_ranges(np.zeros_like(run_lengths), run_lengths) % _WINDOWS_PER_PIECE == 0
    )
    piece_lengths = np.diff(piece_starts, append=len(positions)) + window - 1
    piece_bytes = np.frombuffer(data, np.uint8)[
        concat_ranges(positions[piece_starts], piece_lengths)
    ]
    return {
        "text_id": texts["text_id"].take(row_indices[piece_starts]),
        "doc_id": texts["doc_id"]
        .fill_null(_MAX_DOC_ID)
        .take(row_indices[piece_starts]),
        "start": positions[piece_starts] - offsets[row_indices[piece_starts]],
        "route": routing_keys[piece_starts].view(np.int64),
        "piece": binary_array(piece_bytes, lengths_to_offsets(piece_lengths)),
    }


def _assign_window_owners(
    pieces_df: DataFrame, window: int, index_bytes: int, work: Workspace
) -> DataFrame:
    """Return runs of ``windows`` sharing an ``owner``, by piece digest (``name``) and offset (``skip``)."""
    distinct_df = work.stage(
        pieces_df.groupBy("route", "piece").agg(F.min("doc_id").alias("owner"))
    )
    route_sizes_df = distinct_df.groupBy("route").agg(
        F.sum(F.length("piece")).alias("load")
    )
    skewed_routes_df = work.stage(
        route_sizes_df.filter(F.col("load") > index_bytes // 4)
    )
    flagged_df = SaltedRows(distinct_df, "route").join(
        skewed_routes_df, "left", most_rows=skewed_routes_df.count()
    )

    # For skewed minimizers, split each piece into windows and shard them by their own hashes.
    offset_expr = (
        f"explode(sequence(0, if(load IS NULL, 0, length(piece) - {window}))) AS skip"
    )
    part_expr = f"if(load IS NULL, piece, substring(piece, skip + 1, {window})) AS part"
    hashed_df = flagged_df.withColumn("name", digest(F.col("piece")))
    parts_df = hashed_df.selectExpr("*", offset_expr).selectExpr("*", part_expr)
    num_shards = math.ceil(
        (parts_df.agg(F.sum(F.length("part"))).first()[0] or 1) / index_bytes
    )
    shard_expr = f"int(pmod(if(load IS NULL, xxhash64(route), xxhash64(part)), {num_shards})) AS shard"
    sharded_df = parts_df.selectExpr("name", "skip", "owner", "part", shard_expr)
    schema = "name binary, skip int, windows int, owner bigint"
    owners_df = work.stage(
        map_shards(
            sharded_df, num_shards, partial(_find_owners_in_shard, window), schema
        )
    )
    work.release(distinct_df)
    return owners_df


def _find_owners_in_shard(window: int, shard: pa.Table) -> OutputBatches:
    data, offsets = flatten_binary(shard["part"].combine_chunks())
    text = concat_with_terminators(np.frombuffer(data, np.uint8), offsets)
    suffix_order = suffix_array(text)
    bwt = np.maximum(text - len(shard), -1).astype(np.int16)[suffix_order - 1]
    group_starts = np.flatnonzero(bounded_lcp(bwt, window) < window)

    owners = shard["owner"].to_numpy().repeat(np.diff(offsets) + 1)
    sizes = np.diff(group_starts, append=len(suffix_order))
    group_starts = group_starts[sizes > 1]
    sizes = sizes[sizes > 1]
    duplicates = suffix_order[concat_ranges(group_starts, sizes)]
    owners[duplicates] = np.minimum.reduceat(
        owners[duplicates], lengths_to_offsets(sizes)[:-1]
    ).repeat(sizes)

    window_counts = np.diff(offsets) - window + 1
    owners = owners[concat_ranges(offsets[:-1] + np.arange(len(shard)), window_counts)]
    part_indices = offsets_to_parent_indices(lengths_to_offsets(window_counts))
    run_starts, run_lengths = runs(part_indices, owners)
    yield {
        "name": shard["name"].combine_chunks().take(part_indices[run_starts]),
        "skip": (shard["skip"].to_numpy() - lengths_to_offsets(window_counts)[:-1])[
            part_indices[run_starts]
        ]
        + run_starts,
        "windows": run_lengths,
        "owner": owners[run_starts],
    }


def _merge_span_batches(batches: Batches) -> OutputBatches:
    for batch in batches:
        # Shift each text into its own range so that spans from different texts never merge.
        shifts = batch["spans"].value_parent_indices().to_numpy().astype(np.int64) << 32
        starts, ends = (
            field.to_numpy() + shifts for field in batch["spans"].flatten().flatten()
        )
        starts, ends = merge_spans(starts, ends)
        spans = pa.StructArray.from_arrays(
            [starts % 2**32, ends % 2**32], ["start", "end"]
        )
        offsets = np.searchsorted(starts >> 32, np.arange(len(batch) + 1))
        yield {"text_id": batch["text_id"], "spans": list_array(spans, offsets)}
