"""Compute each fingerprint's document frequency across distinct texts.

A corpus has about as many fingerprints as words, and most occur once. A join would shuffle one row
per fingerprint in each direction. Instead, each shard pre-aggregates its counts and sends them in
packed messages to hash-range-partitioned buckets. Each bucket sums the counts and responds only
for fingerprints that occur more than once. Even a hot fingerprint costs only one entry per shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.arrays import run_start_mask, lengths_to_offsets, runs
from podium.llm.tasks import (
    Batches,
    OutputBatches,
    binary_array,
    flatten_binary,
    map_batches,
    map_shard_pairs,
    map_shards,
    chunk_text_batches,
)
from podium.llm.text import digest, select_id_and_text
from podium.sources.scratch import Workspace

SHARD_BYTES = 2**23

Fingerprinter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
FrequencyLookup = Callable[[np.ndarray], np.ndarray]

# Within a bucket, fingerprints are keyed by their low five bytes. A bucket holds about a million
# keys, so about one in a million collides. Collisions can overcount but never undercount.
_KEY_BYTES = 5
_KEY_BITS = 8 * _KEY_BYTES
_CHUNK_BYTES = 2**18
_ROW_BYTES = 64


def deduplicate_texts(docs: DataFrame, work: Workspace) -> DataFrame:
    """Return each distinct ``text`` with its ``digest``, new ``text_id`` and minimum ``doc_id``."""
    texts = (
        select_id_and_text(docs).groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    )
    return work.stage(
        texts.withColumns(
            {
                "digest": digest(F.col("text")),
                "n_bytes": F.length("text"),
                "text_id": F.monotonically_increasing_id(),
            }
        )
    )


def map_with_frequencies(
    texts: DataFrame,
    work: Workspace,
    fingerprints: Fingerprinter,
    function: Callable[[pa.RecordBatch, FrequencyLookup], Mapping[str, object]],
    schema: str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Apply a function to chunks of `deduplicate_texts` output, passing it a frequency lookup.

    ``fingerprints`` takes an array of texts and returns each text's distinct, uniformly distributed
    64-bit fingerprints as a flat array with per-text offsets. The result is staged in ``work``.

    A task needs about ten times ``shard_bytes`` of memory. Every shard writes to every bucket, so
    increase the shard size beyond a terabyte of text to avoid tiny messages.
    """
    num_rows, total_bytes = texts.agg(
        F.count("*"), F.sum(F.col("n_bytes") + _ROW_BYTES)
    ).first()
    parallelism = work.spark.sparkContext.defaultParallelism
    num_shards = max(math.ceil((total_bytes or 0) / shard_bytes), parallelism)
    buckets = min(num_shards, 2 ** (64 - _KEY_BITS))
    sharded = _assign_shards(texts, math.ceil(max(num_rows, 1) / num_shards))

    build_requests = partial(_build_frequency_requests, fingerprints, buckets)
    message_schema = "shard int, sender int, keys binary, counts binary"
    requests = map_batches(
        sharded.select("shard", "text"), build_requests, message_schema
    )
    responses = work.stage(
        map_shards(requests, buckets, _build_frequency_responses, message_schema)
    )

    def process_shard(shard: pa.Table, shard_responses: pa.Table) -> OutputBatches:
        keys, counts, offsets = _unpack_messages(shard_responses)
        senders = shard_responses["sender"].to_numpy().astype(np.uint64)
        key_index = pd.Index(keys | senders.repeat(np.diff(offsets)) << _KEY_BITS)
        counts = np.append(counts, np.uint32(1))
        for chunk in chunk_text_batches(shard.to_batches(), _CHUNK_BYTES):
            yield function(
                chunk,
                lambda hashes: counts[key_index.get_indexer(_keys(hashes, buckets))],
            )

    shard_texts = sharded.select("shard", "text_id", "doc_id", "text")
    result = work.stage(
        map_shard_pairs(shard_texts, responses, num_shards, process_shard, schema)
    )
    work.release(responses)
    return result


def distinct_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's sorted distinct values, the new offsets, and each value's count."""
    values = values.copy()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    is_run_start = np.append(run_start_mask(values), True)
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.searchsorted(run_starts, offsets),
        np.diff(run_starts),
    )


def _assign_shards(texts: DataFrame, rows_per_shard: int) -> DataFrame:
    """Assign consecutive rows to shards. Texts are stored in hash order, so shards are balanced."""
    texts = texts.withColumn("file", F.shiftright("text_id", 33))
    # Collects only one row per task that wrote the texts.
    file_counts = sorted(texts.groupBy("file").count().collect())
    offsets = lengths_to_offsets([count for _, count in file_counts])
    shifts = [
        (file, int(start) - (file << 33))
        for (file, _), start in zip(file_counts, offsets)
    ]
    shifts = pd.DataFrame(shifts, columns=["file", "shift"], dtype=np.int64)
    shifts = texts.sparkSession.createDataFrame(pa.Table.from_pandas(shifts))
    with_shifts = texts.join(F.broadcast(shifts), "file")
    return with_shifts.withColumn(
        "shard", F.expr(f"int((text_id + shift) div {rows_per_shard})")
    )


def _keys(fingerprints: np.ndarray, buckets: int) -> np.ndarray:
    bucket = (fingerprints >> _KEY_BITS) * buckets >> (64 - _KEY_BITS)
    return bucket << _KEY_BITS | fingerprints & (2**_KEY_BITS - 1)


def _build_frequency_requests(
    fingerprints: Fingerprinter, buckets: int, batches: Batches
) -> OutputBatches:
    for batch in batches:
        senders = batch["shard"].to_numpy()
        for start, num_rows in zip(*runs(senders)):
            chunks = chunk_text_batches([batch.slice(start, num_rows)], _CHUNK_BYTES)
            keys = [_keys(fingerprints(chunk["text"])[0], buckets) for chunk in chunks]
            keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            run_starts, sizes = runs(keys >> _KEY_BITS)
            yield _pack_messages(
                keys[run_starts] >> _KEY_BITS, senders[start], keys, counts, sizes
            )


def _build_frequency_responses(requests: pa.Table) -> OutputBatches:
    keys, counts, offsets = _unpack_messages(requests)
    order = np.argsort(keys)
    run_starts, sizes = runs(keys[order])
    totals = np.minimum(
        np.add.reduceat(counts[order], run_starts, dtype=np.int64), 2**32 - 1
    )
    senders = requests["sender"].to_numpy().astype(np.uint64).repeat(np.diff(offsets))

    repeated_idx = order[(totals > 1).repeat(sizes)]
    routed_keys = senders[repeated_idx] << _KEY_BITS | keys[repeated_idx]
    routed_keys, unique_idx = np.unique(routed_keys, return_index=True)
    totals = totals.repeat(sizes * (totals > 1))[unique_idx]
    run_starts, sizes = runs(routed_keys >> _KEY_BITS)
    bucket = requests["shard"][0].as_py()
    yield _pack_messages(
        routed_keys[run_starts] >> _KEY_BITS, bucket, routed_keys, totals, sizes
    )


def _pack_messages(
    receivers: np.ndarray,
    sender: int,
    keys: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
) -> dict:
    low_bytes = (
        keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].tobytes()
    )
    return {
        "shard": receivers,
        "sender": np.full(len(receivers), sender),
        "keys": binary_array(low_bytes, _KEY_BYTES * lengths_to_offsets(sizes)),
        "counts": binary_array(counts.astype("<u4"), 4 * lengths_to_offsets(sizes)),
    }


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low_bytes, offsets = flatten_binary(messages["keys"].combine_chunks())
    counts = np.frombuffer(
        flatten_binary(messages["counts"].combine_chunks())[0], "<u4"
    )
    keys = np.ndarray(len(counts), "<u8", low_bytes + bytes(8), strides=(_KEY_BYTES,))
    return keys & (2**_KEY_BITS - 1), counts, offsets // _KEY_BYTES
