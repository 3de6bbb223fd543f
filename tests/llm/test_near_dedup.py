"""Test near-duplicate clustering against brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations
from random import Random
from statistics import fmean

import numpy as np
import pytest

from podium.llm.arrays import mix64
from podium.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from podium.llm.weighted_minhash import compute_signature
from tests.llm.support import documents, replace_words, random_text
from tests.support import rows


def brute_force_classes(texts):
    def count_shingles(text):
        words = text.encode().lower().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    shingles = {text or "": count_shingles(text or "") for text in texts}
    doc_freq = Counter(shingle for counts in shingles.values() for shingle in counts)
    idf = {
        shingle: 1 + math.log((1 + len(shingles)) / (1 + n))
        for shingle, n in doc_freq.items()
    }

    def compute_weights(counts):
        sorted_idf = sorted(idf[s] for s in counts.elements())
        trimmed_mean = fmean(sorted_idf[: max(int(0.8 * len(sorted_idf)), 1)])
        return {s: n * min(idf[s] / trimmed_mean, 1) for s, n in counts.items()}

    weights = {text: compute_weights(counts) for text, counts in shingles.items()}
    totals = {
        text: sum(text_weights.values()) for text, text_weights in weights.items()
    }
    clusters = {text: {text} for text in shingles}
    for a, b in combinations(shingles, 2):
        overlap = sum(
            min(weights[a][s], weights[b][s]) for s in shingles[a].keys() & shingles[b]
        )
        if overlap / (totals[a] + totals[b] - overlap) >= 0.8:
            clusters.update(
                dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
            )
    members = [
        [n for n, t in enumerate(texts) if (t or "") in clusters[text or ""]]
        for text in texts
    ]
    return [(n, ids[0], len(ids), n == ids[0]) for n, ids in enumerate(members)]


def test_signature_match_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    elements = mix64(np.arange(700, dtype=np.uint64))
    weights_a = rng.gamma(1, 5, 700).astype(np.float32)
    weights_b = weights_a * rng.choice([0.3, 1, 2.5], 700).astype(np.float32)
    overlap = np.minimum(weights_a, weights_b)[50:].sum()
    matches = compute_signature(elements, weights_a, 6_000) == compute_signature(
        elements[50:], weights_b[50:], 6_000
    )
    jaccard = overlap / (weights_a.sum() + weights_b[50:].sum() - overlap)
    assert matches.mean() == pytest.approx(jaccard, abs=0.025)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 30_000, "tile_bytes": 20_000}])
def test_clusters_match_brute_force_across_shard_and_tile_sizes(spark, sizes):
    rng = Random(1)
    template = random_text("template", 200)
    chain = random_text("chain", 300)
    long_text = random_text("long", 40_000)
    footer = random_text("footer", 150)
    texts = [
        None,
        "",
        " \n",
        "two words",
        "Two  WORDS",
        "two other words",
        "la " * 90,
        "la " * 99,
    ]
    texts += [
        long_text,
        replace_words(long_text, 5, 39_000),
        long_text[: len(long_text) // 2] + random_text("tail", 20_000),
    ]
    texts += [replace_words(chain, *range(0, 30 * n, 10)) for n in range(10)]
    texts += [f"{random_text(n, 30)} {footer}" for n in range(30)] + [
        random_text("copied", 50)
    ] * 100
    # Omit the original of these near-threshold variants so most edges bypass the bucket leader.
    texts += [
        replace_words(template, *rng.sample(range(5, 200, 8), 3)) for _ in range(120)
    ]
    sparse_template = random_text("sparse", 140)
    texts += [
        replace_words(sparse_template, *rng.sample(range(5, 140, 5), 3))
        for _ in range(120)
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), SimilarityConfig(**sizes)
    )
    assert rows(clusters_df.drop("digest")) == brute_force_classes(texts)


def test_detects_near_duplicates_regardless_of_cluster_size(spark):
    rng, texts, expected = Random(2), [], []
    for size in (2, 20, 400):
        original, first_id = random_text(f"group {size}", 200), len(texts)
        edits = (rng.sample(range(5, 195, 5), 3) for _ in range(size - 1))
        texts += [
            original,
            *(
                replace_words(original, *positions, mark=n)
                for n, positions in enumerate(edits)
            ),
        ]
        texts.append(replace_words(original, *range(10, 200, 25), mark="far"))
        expected += [first_id] * size + [first_id + size]
    clusters_df = cluster_near_duplicates(documents(spark, list(enumerate(texts))))
    assert rows(clusters_df.select("doc_id", "class_id")) == list(enumerate(expected))


def test_keeps_one_unmodified_row_per_cluster(spark):
    text_a = random_text(1, 300)
    text_b = random_text(2, 300)
    expected = [
        (4, text_a, "north", None),
        (4, random_text(3, 20)),
        (None, text_b),
        (7, None),
    ]
    duplicates = [
        expected[0],
        (5, replace_words(text_a, 9)),
        (None, replace_words(text_a, 200)),
        (None, text_b),
        (8, ""),
    ]
    docs_df = documents(spark, duplicates + expected)
    assert rows(drop_near_duplicates(docs_df)) == rows(documents(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
