"""Test source mixing: exact quotas, per-source targets and representative shards."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from podium.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    mix_sources,
    permute,
    plan_mix,
    shard_quotas,
)
from tests.llm.support import documents
from tests.support import rows

MIX = MixConfig(
    {"big": 1, "mid": 2, "tiny": 5, None: 1, "mute": 1},
    shard_words=9_000,
    block_words=60,
)
SOURCES = (
    ["big"] * 1_500 + ["mid"] * 600 + ["tiny"] * 10 + [None] * 300 + ["unwanted"] * 20
)
DOCS = [
    (n, "w " * Random(n).randint(1, 40), None, source)
    for n, source in enumerate(SOURCES)
]
DOCS += [
    (-1, None, None, "mute"),
    (-2, " ", None, "big"),
    (None, "no id", None, "tiny"),
]


def test_share_above_cap_is_redistributed():
    assert allocate_capped_shares(Fraction(100), [1, 2, 3, 0], [90, 30, 10, 50]) == [
        60,
        30,
        10,
        0,
    ]
    assert allocate_capped_shares(Fraction(100), [1, 1], [10, 20]) == [10, 20]


def test_shard_quotas_are_balanced_with_disjoint_ranges():
    quotas = np.array([1_000, 0, 333, 1])
    offsets, counts = map(
        np.array, zip(*(shard_quotas(quotas, 7, shard, 5) for shard in range(7)))
    )
    assert set(counts.sum(axis=1)) == {190, 191}
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert np.array_equal(offsets, counts.cumsum(axis=0) - counts)


def test_shard_counts_are_hypergeometric():
    samples = [
        shard_quotas(np.array([30, 70]), 5, 3, seed)[1][0] for seed in range(3_000)
    ]
    assert np.mean(samples) == pytest.approx(20 * 0.3, rel=0.03)
    assert np.var(samples) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 16, 17, 1_000])
def test_blocks_are_permuted(size):
    permuted = permute(
        np.arange(size), np.full(size, size), np.full(size, 7, np.uint64)
    ).tolist()
    assert sorted(permuted) == list(range(size))
    assert size < 3 or permuted != sorted(permuted)


def test_plan_meets_source_targets_and_is_deterministic(spark, many_tasks):
    usage = rows(plan_mix(documents(spark, DOCS + DOCS[:50]), MIX).usage())
    assert len(usage) == len(DOCS)
    sizes = {source: size for _, _, size, _, _, source in usage}
    unit_share = (sum(sizes.values()) - 3 * sizes["tiny"]) / 4
    targets = {
        "big": unit_share,
        "mid": 2 * unit_share,
        None: unit_share,
        "tiny": 3 * sizes["tiny"],
    }
    for source in sizes:
        source_rows = [row for row in usage if row[5] == source]
        assert {row[3] for row in source_rows} == {targets.get(source, 0)}
        assert sum(row[4] for row in source_rows) == pytest.approx(
            targets.get(source, 0), abs=2
        )
        epochs = {taken / size for _, size, _, _, taken, _ in source_rows if size} or {
            0
        }
        assert epochs <= {0, 1, 2, 3} and max(epochs) - min(epochs) <= 1

    reordered_df = documents(spark, DOCS[::-1]).repartition(5)
    assert rows(plan_mix(reordered_df, MIX).usage()) == usage
    assert rows(plan_mix(reordered_df, replace(MIX, seed=1)).usage()) != usage


def test_shards_contain_planned_rows_in_shuffled_order(spark):
    docs_df = documents(spark, DOCS + DOCS[-15:])
    mixed_df = mix_sources(docs_df, MIX)
    assert mixed_df.columns == docs_df.columns
    actual = mixed_df.selectExpr(
        "spark_partition_id() AS part", "doc_id", "source", "text"
    ).collect()
    planned_df = (
        plan_mix(docs_df, MIX)
        .usage()
        .filter("taken > 0")
        .selectExpr("doc_id", "taken div size")
    )
    assert Counter(row.doc_id for row in actual) == dict(rows(planned_df))
    assert {row.part for row in actual} == set(range(6))
    for partition_id in range(6):
        shard_rows = [row for row in actual if row.part == partition_id]
        word_count = sum(len(row.text.split()) for row in shard_rows)
        assert word_count == pytest.approx(8_300, rel=0.1)
        assert (
            0.35
            < sum(row.source == "mid" for row in shard_rows) / len(shard_rows)
            < 0.65
        )
        assert (
            sum(a.source != b.source for a, b in zip(shard_rows, shard_rows[1:]))
            > len(shard_rows) / 2
        )


def test_keeps_oversized_document_intact_and_handles_empty_input(spark):
    long_doc_df = documents(spark, [(1, "w " * 200_000, None, "big")])
    assert rows(mix_sources(long_doc_df, MIX)) == rows(long_doc_df)
    assert mix_sources(documents(spark, []), MIX).count() == 0
