"""Mix sources to target weights, so that each output shard resembles a random sample of the mix.

Each source's documents are shuffled, repeated as needed to reach its target, and split into blocks
of roughly equal word count. A binary tree over the shards then divides the per-source block
quotas: each node samples its left half from a multivariate hypergeometric distribution. This gives
every shard its exact size and every source its exact quota, equivalent to a global block shuffle.
Each shard derives its counts from the seed alone, maps its index range in each source to block ids
through a permutation, and shuffles the documents in those blocks locally.

Sizes are measured in words delimited by ASCII whitespace. Documents are never split.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.arrays import concat_ranges, mix64
from podium.llm.tasks import Batches, OutputBatches, map_batches
from podium.llm.text import doc_id, to_keyed_rows
from podium.operators.joins import BROADCAST_ROWS
from podium.operators.ordered import with_running_totals
from podium.sources.scratch import Workspace, stage, workspace

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# NumPy's hypergeometric sampler requires fewer than a billion items.
_MAX_BLOCKS = 900_000_000


@dataclass(frozen=True)
class MixConfig:
    """Settings for a source mix.

    The target size is ``volume`` times the corpus word count, with each source capped at
    ``most_epochs`` epochs. Blocks grow beyond ``block_words`` if needed to keep their count below
    a billion.
    """

    weights: Weights
    volume: float = 1
    most_epochs: int = 3
    shard_words: int = 2**22
    block_words: int = 2**11
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``documents`` holds each document's ``key``, ``doc_id``, ``source`` and ``size``, plus its
    source's ``source_size`` and ``target``. ``draws`` holds a ``key``, ``shard`` and ``order`` for
    each time a document is sampled.
    """

    documents: DataFrame
    draws: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return every document with its sampled word count, including repeats, as ``taken``."""
        with_counts = self.documents.join(
            self.draws.groupBy("key").count(), "key", "left"
        )
        taken_expr = "size * coalesce(count, 0) AS taken"
        return with_counts.selectExpr(
            "doc_id", "size", "source_size", "target", taken_expr, "source"
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan which documents to sample, how often and into which shards. Deterministic per seed.

    Weights are a mapping by source, or a function of the sources sorted by code point with null
    last. Sources without a weight are excluded, and documents without words are never sampled.
    Rows are deduplicated on id, source and text, with null ids treated as equal. Each source
    deviates from its target by at most half the size of its longest document. Other columns are
    ignored, and empty input produces an empty mix.
    """
    spark = docs.sparkSession
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")
    doc_sizes = docs.select(
        _key().alias("key"), "source", word_count.alias("size")
    ).distinct()
    with workspace(spark, "mix") as work:
        doc_sizes = work.stage(doc_sizes)
        sources = _build_source_table(doc_sizes, config)
        sources_df = F.broadcast(spark.createDataFrame(sources))
        documents = doc_sizes.join(
            sources_df, doc_sizes.source.eqNullSafe(sources_df.name)
        ).drop("name")
        documents = stage(documents.withColumn("doc_id", F.col("key.doc_id")))

        target_words = sources["words"].to_numpy()
        block_words = max(
            config.block_words, math.ceil(target_words.sum() / _MAX_BLOCKS)
        )
        num_shards = max(math.ceil(target_words.sum() / config.shard_words), 1)
        blocks = _assign_blocks_to_shards(
            spark, -(-target_words // block_words), num_shards, config.seed
        )
        positions = _assign_positions(documents, config.seed, work)
        with_blocks = positions.withColumn(
            "block", F.expr(f"position div {block_words}")
        )
        order = F.xxhash64(F.lit(config.seed), "key", "position").alias("order")
        draws = with_blocks.join(blocks, ["number", "block"]).select(
            "key", "shard", order
        )
        return MixPlan(documents, stage(draws), num_shards)


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows sampled by `plan_mix` with all columns, one shuffled partition per shard."""
    plan = plan_mix(docs, config)
    rows = to_keyed_rows(docs, _key()).dropDuplicates(["key"]).join(plan.draws, "key")
    return (
        rows.repartitionById(plan.shards, "shard")
        .sortWithinPartitions("order")
        .select("row.*")
    )


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate a total by weight, redistributing any excess over a cap to the other entries."""
    weights, shares = [Fraction(weight) for weight in weights], [Fraction(0)] * len(
        caps
    )
    if any(weight < 0 for weight in weights):
        raise ValueError("a source's weight cannot be negative")
    remaining_weight = sum(weights)
    nonzero_idx = [index for index, weight in enumerate(weights) if weight]
    for index in sorted(nonzero_idx, key=lambda index: caps[index] / weights[index]):
        shares[index] = min(
            total * weights[index] / remaining_weight, Fraction(caps[index])
        )
        total = total - shares[index]
        remaining_weight = remaining_weight - weights[index]
    return shares


def shard_quotas(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return the per-source block counts assigned to all earlier shards and to this shard."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // num_shards - total * low // num_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_size)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def permute(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each value through a keyed pseudorandom permutation of ``range(size)``.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the value
    is in range.
    """
    values, pending = values.astype(np.uint64), np.arange(len(values))
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(4):
            left, right = (
                right,
                left ^ mix64(keys[pending] + 4 * right + round_idx) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _key() -> Column:
    content_hash = F.xxhash64(F.isnull("source"), "source", "text")
    return F.struct(doc_id().alias("doc_id"), content_hash.alias("content"))


def _build_source_table(doc_sizes: DataFrame, config: MixConfig) -> pa.Table:
    source_sizes = dict(
        doc_sizes.groupBy("source").sum("size").limit(BROADCAST_ROWS + 1).collect()
    )
    if len(source_sizes) > BROADCAST_ROWS:
        raise ValueError(f"a mix can have at most {BROADCAST_ROWS:,} sources")
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = config.weights(names) if callable(config.weights) else config.weights
    targets = allocate_capped_shares(
        Fraction(config.volume) * sum(source_sizes.values()),
        [weights.get(name, 0) for name in names],
        [config.most_epochs * source_sizes[name] for name in names],
    )
    columns = {
        "name": pa.array(names, pa.string()),
        "number": pa.array(range(len(names)), pa.int32()),
        "source_size": pa.array([source_sizes[name] for name in names], pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
        "words": pa.array(map(round, targets), pa.int64()),
    }
    return pa.table(columns)


def _assign_positions(documents: DataFrame, seed: int, work: Workspace) -> DataFrame:
    """Return one row per draw, with ``position`` as its word offset within its source's quota."""
    shuffled = documents.filter("size > 0").withColumn(
        "lot", F.xxhash64(F.lit(seed), "key")
    )
    cumulative = with_running_totals(
        shuffled, ["number"], ["lot", "key"], sums={"end": "size"}
    )
    in_partial_epoch = F.expr("end <= words % source_size")
    with_uses = cumulative.withColumn(
        "uses", F.expr("words div source_size") + in_partial_epoch.cast("int")
    )
    position_expr = "explode(transform(sequence(0, uses - 1), n -> n * source_size + end - size)) position"
    base_draws = with_uses.filter("uses > 0").selectExpr("key", "number", position_expr)

    # Each source has at most one gap left. Fill it with the remaining document closest in size.
    remaining = cumulative.filter(~in_partial_epoch)
    gaps = remaining.selectExpr("number", "words % source_size - (end - size) AS gap")
    candidates = remaining.join(F.broadcast(gaps.filter("gap > 0")), "number").filter(
        "size < 2 * gap"
    )
    best_fit = F.expr(
        "min(struct(abs(size - gap), lot, key, words - gap AS position)) AS best"
    )
    gap_draws = (
        candidates.groupBy("number")
        .agg(best_fit)
        .select("best.key", "number", "best.position")
    )
    return work.stage(base_draws.unionByName(gap_draws))


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Return the ``shard`` assigned to each pair of source ``number`` and ``block``."""
    keys = np.random.default_rng(seed).integers(
        2**63, size=len(quotas), dtype=np.uint64
    )

    def sample_blocks(batches: Batches) -> OutputBatches:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = shard_quotas(quotas, num_shards, shard, seed)
                source_ids = np.arange(len(quotas)).repeat(counts)
                blocks = permute(
                    concat_ranges(offsets, counts), quotas[source_ids], keys[source_ids]
                )
                yield {
                    "shard": np.full(len(blocks), shard),
                    "number": source_ids,
                    "block": blocks,
                }

    return map_batches(
        spark.range(num_shards), sample_blocks, "shard int, number int, block bigint"
    )
