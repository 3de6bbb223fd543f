"""A byte-level context-mixing language model for scoring documents.

Each byte is predicted bit by bit, as in Mahoney's "Adaptive Weighing of Context Models for Lossless
Data Compression":

1. One predictor per context order looks up how often each bit followed that exact context.
2. A match model predicts the byte that last followed the same long context in the same text.
3. A logistic mixer combines their log-odds. A gate selects the weight set from the bit position,
   the counts of the two longest contexts, and whether a match is still active.
4. An adaptive probability map (APM), indexed by the byte's preceding bits, refines the result.

The mixer and the APM are trained by online gradient descent. A *window* is a byte together with its
longest context and the match model's predicted byte. Identical windows are identical training
examples, so the corpus is first aggregated into window counts. Each shard of windows is then
trained on in a task, and the parameters are averaged across shards.

Every context has its own counters, so the model grows with the corpus. The most frequent contexts
are broadcast. The rest stay in a table and are joined to the window shards that need them.

Texts are normalized by lowercasing A-Z and collapsing whitespace, and an end-of-text marker is
appended. Only the match model adapts during scoring. It is reset for each text, so a document's
score does not depend on neighbouring documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.numbers import log_bucket
from podium.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    sum_by_key,
    segment_sums,
)
from podium.llm.tasks import (
    Batches,
    OutputBatches,
    binary_array,
    flatten_binary,
    list_array,
    map_batches,
    map_shard_pairs,
    map_shards,
    chunk_text_batches,
)
from podium.llm.text import select_id_and_text
from podium.operators.joins import SaltedRows
from podium.sources.scratch import stage, workspace

# This byte never occurs in UTF-8. It pads the context before a text and is the end-of-text marker.
_BOUNDARY_BYTE = b"\xff"

_PRIOR = np.float32(0.05)
_CONFIDENCE_LEVELS = 8
_NUM_GATES = 2 * 8 * _CONFIDENCE_LEVELS**2
# Match model log-odds for a correct bit, the first mispredicted bit, and any bits after that.
_MATCH_LOG_ODDS = np.array([4, -4, 0], np.float32)
_NUM_KNOTS = 25

_CHUNK_BYTES = 2**18
_WINDOWS_PER_STEP = 512
_WINDOWS_PER_SHARD = 500_000
_MAX_KEYS_IN_MEMORY = 3_000_000
_CACHE_BITS = 22
_PARTIAL_SCORE_SCHEMA = "doc_id bigint, bits double, n_bytes bigint, rest array<bigint>"


@dataclass(frozen=True)
class ContextConfig:
    """Context settings. ``orders`` lists two or more ascending context lengths of at most 6 bytes.

    Each order adds up to ``2 ** table_bits`` slots of 64 bytes to the broadcast table. Slots that
    do not fit are joined instead, so ``table_bits`` does not affect results.

    ``match_bytes`` is the match model's context length, from 8 to 16. None disables the match
    model, so that repetition within a text does not improve its score.
    """

    orders: tuple[int, ...] = (1, 2, 3, 4, 5)
    table_bits: int = 18
    match_bytes: int | None = 12

    def __post_init__(self) -> None:
        if len(self.orders) < 2 or list(self.orders) != sorted(
            {*self.orders} & {*range(7)}
        ):
            raise ValueError(
                "orders must be two or more ascending lengths of at most 6"
            )
        if self.match_bytes not in (None, *range(8, 17)):
            raise ValueError("match_bytes must be None or from 8 to 16")

    @property
    def common_slots(self) -> int:
        return sum(2 ** min(self.table_bits, 12 + 2 * order) for order in self.orders)

    def windows(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return one window per byte and end-of-text marker, and each text's offset into them.

        A window's lowest byte is the target. Its highest is the match model's prediction, or zero.
        """
        max_order = self.orders[-1]
        padding = self.match_bytes or self.orders[-1]
        texts = [b" ".join(text.lower().split()) for text in texts]
        lengths = np.array([len(text) for text in texts])
        packed = sliding_uint64((_BOUNDARY_BYTE * padding).join([b"", *texts, b""]))
        positions = concat_ranges(
            lengths_to_offsets(lengths + padding)[:-1] + padding, lengths + 1
        )
        windows = packed[positions - max_order] >> (56 - 8 * max_order)
        offsets = lengths_to_offsets(lengths + 1)
        if self.match_bytes:
            earlier, later = _find_context_repeats(
                packed[positions - padding], packed[positions - 8], offsets
            )
            windows[later] |= windows[earlier] << 56
        return windows, offsets

    def cells_of(self, windows: np.ndarray) -> np.ndarray:
        """Return the counter id of each nibble in each context, shaped (context, nibble, window).

        A slot has 16 counters, one per nibble value. The slot id encodes the context, its order
        and the preceding nibble, so contexts never collide.
        """
        high, low = (windows >> 4) & 15, windows & 15
        cells = np.empty((len(self.orders), 2, len(windows)), np.int64)
        for row, order in zip(cells, self.orders):
            context = (((windows >> 8) & (2 ** (8 * order) - 1)) << 3 | order) << 5
            for nibble, (prefix, value) in enumerate(((16, high), (high, low))):
                row[nibble] = (context | prefix) << 4 | value
        return cells


@dataclass(frozen=True)
class ContextModel:
    """Model parameters: context counts, mixer weights by predictor and gate, and the APM.

    ``counts`` has a row for each of the most frequent ``slots``. The remaining ``n_rare`` slots are
    in the ``rare`` table, which is valid for the lifetime of the Spark application.
    """

    contexts: ContextConfig
    slots: np.ndarray
    counts: np.ndarray
    rare: DataFrame
    n_rare: int
    weights: np.ndarray
    refinement: np.ndarray


class Coder:
    """The executor-side form of a model. Log-odds are relative to the observed bit.

    Only frequent slots are loaded. Costs that may depend on a rare slot are NaN; see `completed`.
    """

    def __init__(self, model: ContextModel) -> None:
        self._contexts = model.contexts
        self._complete = not model.n_rare
        self.weights = model.weights
        self.refinement = model.refinement
        self._slots = pd.Index(model.slots)
        self._tree = _build_count_trees(model.counts)
        self._memo_windows = self._memo_bits = None

    def lacking(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the required slots that are not loaded, and the index of each one's window."""
        slots = self._contexts.cells_of(windows).ravel() >> 4
        missing = np.flatnonzero(self._slots.get_indexer(slots) < 0)
        return slots[missing], missing % len(windows)

    def completed(self, rare_slots: pa.Table) -> Coder:
        """Return a copy extended with rare slots, so it can score a given set of windows.

        ``rare_slots`` must include every slot of the model that `lacking` reports for them.
        """
        coder, (slots, counts) = copy(self), _unpack_slot_counts(rare_slots)
        coder._slots = pd.Index(np.concatenate([self._slots, slots]))
        coder._tree = np.concatenate([self._tree[:-32], _build_count_trees(counts)])
        coder._complete, coder._memo_windows, coder._memo_bits = True, None, None
        return coder

    def text_bits(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cost in bits and its byte length, including the end-of-text marker."""
        windows, offsets = self._contexts.windows(texts)
        return segment_sums(self.recalled_bits(windows), offsets), np.diff(offsets)

    def recalled_bits(self, windows: np.ndarray) -> np.ndarray:
        """Return `window_bits` through a direct-mapped cache, since most windows recur."""
        if self._memo_windows is None:
            self._memo_windows = np.zeros(2**_CACHE_BITS, np.uint64)
            self._memo_bits = np.full(
                2**_CACHE_BITS, self.window_bits(self._memo_windows[:1])[0]
            )
        buckets = (windows * GOLDEN_RATIO_64 >> (64 - _CACHE_BITS)).view(np.int64)
        bits = self._memo_bits[buckets]
        misses = np.flatnonzero(self._memo_windows[buckets] != windows)
        uncached, inverse = np.unique(windows[misses], return_inverse=True)
        bits[misses] = self.window_bits(uncached)[inverse]
        self._memo_windows[buckets[misses]] = windows[misses]
        self._memo_bits[buckets[misses]] = bits[misses]
        return bits

    def window_bits(self, windows: np.ndarray) -> np.ndarray:
        """Return the cost in bits of each window's target byte."""
        bits = np.empty(len(windows), np.float32)
        for start in range(0, len(windows), 2 * _WINDOWS_PER_STEP):
            batch = slice(start, start + 2 * _WINDOWS_PER_STEP)
            cells = self._find(windows[batch])
            *_, mixed = self._mix(windows[batch], cells, left_out=0)
            *_, refined = self._refine(windows[batch], mixed)
            is_resolved = self._complete or (cells >= 0).all(axis=(0, 1))
            bits[batch] = np.where(
                is_resolved, sum(-np.log2(_sigmoid(refined))), np.nan
            )
        return bits

    def learn(
        self, windows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on the windows in the given order and return each parameter's update count.

        Predictions use leave-one-out counts. Otherwise a context seen only once would always
        predict correctly, and the mixer would overfit to it.
        """
        self.weights, self.refinement = self.weights.copy(), self.refinement.copy()
        mixer_opt = _Adagrad(self.weights, 0.05)
        apm_opt = _Adagrad(self.refinement, 0.02)
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            batch = slice(start, start + _WINDOWS_PER_STEP)
            inputs, gates, mixed = self._mix(
                windows[batch], self._find(windows[batch]), left_out=1
            )
            signs, knots, fractions, refined = self._refine(windows[batch], mixed)
            row_offsets = _NUM_GATES * np.arange(len(inputs))[:, None, None]
            mixer_opt.step(
                row_offsets + gates, inputs * (counts[batch] * _sigmoid(-mixed))
            )
            errors = signs * counts[batch] * _sigmoid(-refined)
            apm_opt.step(
                np.stack([knots, knots + 1]),
                np.stack([1 - fractions, fractions]) * errors,
            )
        return mixer_opt.visits, apm_opt.visits

    def _find(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of the windows' counters. Missing slots get negative indices."""
        cells = self._contexts.cells_of(windows)
        return (
            self._slots.get_indexer(cells.ravel() >> 4).reshape(cells.shape) << 4
            | cells & 15
        )

    def _mix(
        self, windows: np.ndarray, cells: np.ndarray, left_out: int
    ) -> tuple[np.ndarray, ...]:
        cells = cells[:, :, None]
        nodes = (cells >> 4 << 5) + ((cells & 15 | 16) >> np.arange(3, -1, -1)[:, None])
        nodes = nodes.reshape(len(cells), 8, len(windows))
        n_same = np.maximum(self._seen(nodes) - left_out, 0)
        n_opposite = self._seen(nodes ^ 1)
        match = _match_log_odds(windows)
        inputs = np.concatenate(
            [np.log((n_same + _PRIOR) / (n_opposite + _PRIOR)), match[None]]
        )
        levels = np.minimum(
            np.frexp(n_same[-2:] + n_opposite[-2:])[1], _CONFIDENCE_LEVELS - 1
        )
        gates = (levels[0] * _CONFIDENCE_LEVELS + levels[1]) * 8 + np.arange(8)[:, None]
        gates = 2 * gates + (match != 0)
        return inputs, gates, (inputs * self.weights.take(gates, axis=1)).sum(axis=0)

    def _seen(self, nodes: np.ndarray) -> np.ndarray:
        return (self._tree[nodes].astype(np.uint32) << 16).view(np.float32)

    def _refine(self, windows: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, ...]:
        prefixes = (windows & 255 | 256).view(np.int64) >> np.arange(7, -1, -1)[:, None]
        signs = (2 * (prefixes & 1) - 1).astype(np.float32)
        positions = np.clip(signs * mixed + _NUM_KNOTS // 2, 0, _NUM_KNOTS - 1.001)
        knots = (prefixes >> 1) * _NUM_KNOTS + positions.astype(np.int64)
        fractions = positions - np.floor(positions)
        corrections = (
            self.refinement[knots] * (1 - fractions)
            + self.refinement[knots + 1] * fractions
        )
        return signs, knots, fractions, mixed + signs * corrections


class _Adagrad:
    """In-place Adagrad optimizer. Each parameter's step size decays as its gradients accumulate."""

    def __init__(self, params: np.ndarray, learning_rate: float) -> None:
        self._values = params.reshape(-1)
        self._rate = learning_rate
        self._squares = np.ones(params.size)
        self.visits = np.zeros(params.size)

    def step(self, indices: np.ndarray, sample_gradients: np.ndarray) -> None:
        gradient = np.bincount(
            indices.ravel(), sample_gradients.ravel(), len(self._values)
        )
        self._squares += gradient**2
        self._values += self._rate * gradient / np.sqrt(self._squares)
        self.visits += gradient != 0


def train_context_model(
    docs: DataFrame, contexts: ContextConfig = ContextConfig()
) -> ContextModel:
    """Train a model on every byte of every row.

    Null texts are treated as empty, and duplicate rows are counted each time. A model trained on
    empty input predicts every bit with equal probability.
    """
    spark = docs.sparkSession
    with workspace(spark, "context-model") as scratch:
        count_windows = partial(_count_windows, contexts)
        partial_counts = map_batches(
            select_id_and_text(docs).select("text"),
            count_windows,
            "window bigint, n bigint",
        )
        windows = scratch.stage(
            partial_counts.groupBy("window").agg(F.sum("n").alias("n"))
        )

        slots = scratch.stage(_count_slots(contexts, windows))
        common, rare = _split_by_frequency(slots, contexts.common_slots)
        common_arrays, rare = _unpack_slot_counts(common.toArrow()), stage(rare)

        weights = np.zeros((len(contexts.orders) + 1, _NUM_GATES), np.float32)
        weights[:-1] = 1 / len(contexts.orders)
        refinement = np.zeros(256 * _NUM_KNOTS, np.float32)
        model = ContextModel(
            contexts, *common_arrays, rare, rare.count(), weights, refinement
        )
        return _train_mixer(model, windows)


def score_documents(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Return ``doc_id``, ``bits``, ``n_bytes`` and ``bits_per_byte`` for every row.

    Lower scores mean more typical text. Texts are never truncated. The end-of-text marker counts
    as a byte, so a null or empty text has length 1. Ids may be null or duplicated, other columns
    are ignored, and empty input gives empty output.
    """
    contexts = model.contexts
    broadcast_coder = docs.sparkSession.sparkContext.broadcast(Coder(model))

    def score_common(batches: Batches) -> OutputBatches:
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            windows, offsets = contexts.windows(chunk["text"].to_pylist())
            bits = broadcast_coder.value.recalled_bits(windows)
            unscored = np.flatnonzero(np.isnan(bits))
            bits[unscored] = 0
            yield {
                "doc_id": chunk["doc_id"],
                "bits": segment_sums(bits, offsets),
                "n_bytes": np.diff(offsets),
                "rest": list_array(
                    windows[unscored].view(np.int64), np.searchsorted(unscored, offsets)
                ),
            }

    def score_rare(coder: Coder, shard: pa.Table) -> OutputBatches:
        windows = shard["window"].to_numpy()
        yield {"window": windows, "cost": coder.window_bits(windows.view(np.uint64))}

    with workspace(docs.sparkSession, "context-scores") as scratch:
        partial_scores = map_batches(
            select_id_and_text(docs), score_common, _PARTIAL_SCORE_SCHEMA
        )
        partial_scores = scratch.stage(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        rare_windows = partial_scores.selectExpr("row", "explode(rest) AS window")
        distinct_windows = scratch.stage(rare_windows.select("window").distinct())
        costs = _map_windows(
            model,
            broadcast_coder,
            distinct_windows,
            score_rare,
            "window bigint, cost float",
        )
        rare_bits = (
            SaltedRows(rare_windows, "window")
            .join(costs)
            .groupBy("row")
            .agg(F.expr("sum(cost) more"))
        )
        bits = F.expr("bits + coalesce(more, 0) AS bits")
        scores = stage(
            partial_scores.join(rare_bits, "row", "left").select(
                "doc_id", bits, "n_bytes"
            )
        )
    broadcast_coder.destroy()
    return scores.withColumn("bits_per_byte", F.col("bits") / F.col("n_bytes"))


def _find_context_repeats(
    prefixes: np.ndarray, suffixes: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Return the earlier and later positions of consecutive occurrences of a context in one text.

    A context is identified by its first and last eight bytes.
    """
    index_bits = len(prefixes).bit_length()
    keys = (mix64(prefixes) + suffixes) * GOLDEN_RATIO_64 >> index_bits << index_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    candidates = np.flatnonzero((keys[1:] ^ keys[:-1]) >> index_bits == 0)
    earlier, later = (
        (keys[candidates + step] & (2**index_bits - 1)).view(np.int64)
        for step in (0, 1)
    )
    text_starts = offsets[np.searchsorted(offsets, later, side="right") - 1]
    is_equal = (prefixes[earlier] == prefixes[later]) & (
        suffixes[earlier] == suffixes[later]
    )
    is_repeat = is_equal & (earlier >= text_starts)
    return earlier[is_repeat], later[is_repeat]


def _match_log_odds(windows: np.ndarray) -> np.ndarray:
    log_odds = np.zeros((8, len(windows)), np.float32)
    matched = np.flatnonzero(windows >> 56)
    error_bits = ((windows[matched] >> 56 ^ windows[matched]) & 255).view(np.int64)
    log_odds[:, matched] = _MATCH_LOG_ODDS.take(
        error_bits >> np.arange(7, -1, -1)[:, None], mode="clip"
    )
    return log_odds


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _build_count_trees(counts: np.ndarray) -> np.ndarray:
    """Build a binary sum tree in heap layout over each slot's 16 counters, plus a final empty tree.

    Nodes store the upper 16 bits of a float32, which is exact up to 256 and within 1% above that.
    """
    trees = np.zeros((len(counts) + 1, 32), np.uint16)
    level = counts
    for width in (16, 8, 4, 2):
        trees[:-1, width : 2 * width] = level.view(np.uint32) >> 16
        level = level[:, ::2] + level[:, 1::2]
    return trees.reshape(-1)


def _unpack_slot_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data = b"".join(
        flatten_binary(chunk)[0] for chunk in table["counts"].chunks if len(chunk)
    )
    return table["slot"].to_numpy(), np.frombuffer(data, np.float32).reshape(-1, 16)


def _partial_sums(chunks: Iterable[tuple]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pre-aggregate (keys, counts) chunks by key, flushing as needed to bound memory use."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk[0])
        if size > _MAX_KEYS_IN_MEMORY:
            buffer = [sum_by_key(*map(np.concatenate, zip(*buffer)))]
            size = len(buffer[0][0])
            if size > _MAX_KEYS_IN_MEMORY // 2:
                size = 0
                yield buffer.pop()
    if buffer:
        yield sum_by_key(*map(np.concatenate, zip(*buffer)))


def _count_windows(contexts: ContextConfig, batches: Batches) -> OutputBatches:
    chunks = (
        chunk["text"].to_pylist() for chunk in chunk_text_batches(batches, _CHUNK_BYTES)
    )
    chunk_counts = (
        np.unique(contexts.windows(texts)[0], return_counts=True) for texts in chunks
    )
    for windows, counts in _partial_sums(chunk_counts):
        yield {"window": windows.view(np.int64), "n": counts}


def _count_slots(contexts: ContextConfig, windows: DataFrame) -> DataFrame:
    """Return every ``slot`` used by the windows, with its 16 ``counts`` and their sum ``n``."""

    def count_batch_cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        cells = contexts.cells_of(batch["window"].to_numpy().view(np.uint64))
        return sum_by_key(cells.ravel(), np.tile(batch["n"].to_numpy(), 2 * len(cells)))

    def count_cells(batches: Batches) -> OutputBatches:
        for cells, counts in _partial_sums(map(count_batch_cells, batches)):
            yield {"cell": cells, "n": counts}

    def aggregate_slots(shard: pa.Table) -> OutputBatches:
        cells, sums = sum_by_key(shard["cell"].to_numpy(), shard["n"].to_numpy())
        slots, starts, rows = np.unique(
            cells >> 4, return_index=True, return_inverse=True
        )
        counts = np.zeros(16 * len(slots), np.float32)
        counts[rows << 4 | cells & 15] = sums
        packed = binary_array(counts, 64 * np.arange(len(slots) + 1))
        yield {"slot": slots, "counts": packed, "n": np.add.reduceat(sums, starts)}

    num_shards = max(
        math.ceil(windows.count() * 2 * len(contexts.orders) / _MAX_KEYS_IN_MEMORY), 1
    )
    cell_counts = map_batches(windows, count_cells, "cell bigint, n bigint")
    sharded = cell_counts.withColumn(
        "shard", F.pmod(F.hash(F.shiftright("cell", 4)), F.lit(num_shards))
    )
    return map_shards(
        sharded, num_shards, aggregate_slots, "slot bigint, counts binary, n bigint"
    )


def _split_by_frequency(
    slots: DataFrame, max_common: int
) -> tuple[DataFrame, DataFrame]:
    """Split slots into up to ``max_common`` most frequent and the rest, at a histogram cutoff."""
    bucket = log_bucket(F.col("n"), steps=8)
    histogram = sorted(slots.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    cutoff = next(
        (
            level
            for (level, _), total in zip(histogram, running_totals)
            if total > max_common
        ),
        -1,
    )
    return slots.where(bucket > cutoff).drop("n"), slots.where(bucket <= cutoff).drop(
        "n"
    )


def _map_windows(
    model: ContextModel,
    broadcast_coder: Broadcast[Coder],
    windows: DataFrame,
    func: Callable[[Coder, pa.Table], OutputBatches],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard of distinct windows, with a coder that has all their slots."""

    def find_missing_slots(batches: Batches) -> OutputBatches:
        for batch in batches:
            slots, indices = broadcast_coder.value.lacking(
                batch["window"].to_numpy().view(np.uint64)
            )
            yield {"shard": batch["shard"].take(indices), "slot": slots}

    def process_shard(shard: pa.Table, rare_slots: pa.Table) -> OutputBatches:
        return func(broadcast_coder.value.completed(rare_slots), shard)

    num_shards = max(math.ceil(windows.count() / _WINDOWS_PER_SHARD), 1)
    sharded = windows.withColumn("shard", F.pmod(F.hash("window"), F.lit(num_shards)))
    missing_slots = map_batches(
        sharded, find_missing_slots, "shard int, slot bigint"
    ).distinct()
    return map_shard_pairs(
        sharded,
        missing_slots.join(model.rare, "slot"),
        num_shards,
        process_shard,
        schema,
    )


def _train_mixer(model: ContextModel, windows: DataFrame) -> ContextModel:
    broadcast_coder = windows.sparkSession.sparkContext.broadcast(Coder(model))

    def train_shard(coder: Coder, shard: pa.Table) -> OutputBatches:
        shard_windows = shard["window"].to_numpy().view(np.uint64)
        order = np.argsort(mix64(shard_windows))
        update_counts = np.concatenate(
            coder.learn(shard_windows[order], shard["n"].to_numpy()[order])
        )
        params = np.concatenate([coder.weights.ravel(), coder.refinement])
        updated = np.flatnonzero(update_counts)
        yield {
            "place": updated,
            "value": params[updated],
            "visits": update_counts[updated],
        }

    shard_params = _map_windows(
        model,
        broadcast_coder,
        windows,
        train_shard,
        "place int, value double, visits double",
    )
    means = shard_params.groupBy("place").agg(
        F.expr("sum(value * visits) / sum(visits) AS mean")
    )
    means = means.toArrow()
    broadcast_coder.destroy()

    params = np.concatenate([model.weights.ravel(), model.refinement])
    params[means["place"].to_numpy()] = means["mean"].to_numpy()
    weights, refinement = np.split(params, [model.weights.size])
    return replace(
        model, weights=weights.reshape(-1, _NUM_GATES), refinement=refinement
    )
