"""Test the context-mixing model on held-out text and the unigram model against reference counts."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest

from podium.llm.context_mixing import (
    Coder,
    ContextConfig,
    score_documents,
    train_context_model,
)
from podium.llm.unigram import compute_unigram_scores
from tests.llm.support import documents, random_text
from tests.support import rows

SMALL_CONTEXTS = ContextConfig(table_bits=14)
TRAINING_DOCS = [(n, random_text(n, 200)) for n in range(200)] + [
    (None, None),
    (1, ""),
    (1, ""),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_context_model(documents(spark, TRAINING_DOCS), SMALL_CONTEXTS)


def test_every_training_byte_is_counted_once_per_table(model):
    total_bytes = sum(len(text or "") + 1 for _, text in TRAINING_DOCS)
    assert model.counts.sum(dtype=np.float64) == total_bytes * 2 * len(
        SMALL_CONTEXTS.orders
    )


@pytest.mark.parametrize("context", [b"kaki ", b"\xff" * 5, b"never", b"r\0kaki "])
def test_next_byte_probabilities_sum_to_one(model, context):
    windows = np.array(
        [int.from_bytes(context + bytes([byte])) for byte in range(256)], np.uint64
    )
    assert np.exp2(-Coder(model).window_bits(windows)).sum() == pytest.approx(
        1, abs=1e-4
    )


@pytest.mark.parametrize("length", [8, 12, 16])
def test_match_model_predicts_from_latest_context_match_in_same_text(length):
    rng = Random(length)
    texts = [
        bytes(rng.choices(b"ab", [9, 1], k=size)) for size in (0, 5, 400, 0, 3_000)
    ]
    texts += [texts[2], b"a" * 99]
    expected = []
    for text in texts:
        padded = b"\xff" * length + text + b"\xff"
        next_byte_by_context = {}
        for pos in range(length, len(padded)):
            expected.append(next_byte_by_context.get(padded[pos - length : pos], 0))
            next_byte_by_context[padded[pos - length : pos]] = padded[pos]
    windows, _ = ContextConfig(match_bytes=length).windows(texts)
    assert (windows >> 56).tolist() == expected
    assert np.array_equal(
        windows << 8 >> 8, ContextConfig(match_bytes=None).windows(texts)[0]
    )


def test_passage_repeated_within_text_costs_fewer_bits(spark):
    repetitive_docs = [(n, " ".join([random_text(-n, 30)] * 2)) for n in range(1, 100)]
    coder = Coder(
        train_context_model(
            documents(spark, TRAINING_DOCS + repetitive_docs), SMALL_CONTEXTS
        )
    )
    passage = random_text("held out", 300).encode()
    (single_bits, copy_bits, doubled_bits), _ = coder.text_bits(
        [passage, passage, passage + b" " + passage]
    )
    assert single_bits == copy_bits
    assert single_bits < doubled_bits < 1.3 * single_bits


@pytest.mark.parametrize(
    "wrong", [{"orders": (1, 7)}, {"orders": (2, 1)}, {"match_bytes": 7}]
)
def test_rejects_invalid_context_config(wrong):
    with pytest.raises(ValueError):
        ContextConfig(**wrong)


def test_held_out_code_length_is_close_to_entropy(spark, model):
    text = random_text("held out", 5_000)
    shuffled = "".join(Random(1).sample(text, len(text)))
    texts = [text, random_text(1, 500, "west"), shuffled]
    scores = rows(score_documents(documents(spark, list(enumerate(texts))), model))
    # Each word has one of three lengths and averages three syllables, each drawn from twelve.
    entropy = 5_000 * (math.log2(3) + 3 * math.log2(12))
    assert entropy * 0.98 < scores[0][1] < entropy * 1.05
    assert min(scores[1][3], scores[2][3]) > 2 * scores[0][3]


def test_trained_mixer_outperforms_uniform_weights(model):
    texts = [random_text("held out", 5_000).encode()]
    baseline = replace(
        model, weights=np.full_like(model.weights, 0.2), refinement=0 * model.refinement
    )
    assert Coder(model).text_bits(texts)[0] < Coder(baseline).text_bits(texts)[0]


def test_score_covers_full_text_and_is_independent_of_other_documents(spark, model):
    long_text = random_text("long", 100_000)
    docs = [
        (1, long_text),
        (2, None),
        (3, " \n"),
        (4, "Kaki  RUTA"),
        *[(None, "kaki ruta")] * 2,
    ]
    scores = {
        row[0]: row[1:] for row in rows(score_documents(documents(spark, docs), model))
    }
    expected_bits = (
        Coder(model)
        .window_bits(SMALL_CONTEXTS.windows([long_text.encode()])[0])
        .sum(dtype=np.float64)
    )
    assert scores[1][:2] == (pytest.approx(expected_bits), len(long_text) + 1)
    assert scores[2] == scores[3] and scores[2][1] == 1
    assert scores[4] == scores[None]


def test_training_is_deterministic_across_partitionings(spark, model):
    retrained = train_context_model(
        documents(spark, TRAINING_DOCS[::-1]).repartition(5), SMALL_CONTEXTS
    )
    assert np.array_equal(retrained.weights, model.weights)


@pytest.fixture(scope="module")
def cramped(spark):
    return train_context_model(
        documents(spark, TRAINING_DOCS), ContextConfig(table_bits=8)
    )


def test_contexts_overflowing_broadcast_table_keep_exact_counts(cramped):
    expected = defaultdict(lambda: [0] * 16)
    for _, text in TRAINING_DOCS:
        padded = b"\xff" * 5 + (text or "").encode() + b"\xff"
        for pos, order in product(range(5, len(padded)), SMALL_CONTEXTS.orders):
            context, (high, low) = padded[pos - order : pos], divmod(padded[pos], 16)
            expected[context, None][high] += 1
            expected[context, high][low] += 1
    rare_counts = [
        np.frombuffer(row.counts, np.float32).tolist() for row in cramped.rare.collect()
    ]
    assert 0 < len(cramped.counts) <= 5 * 2**8 < len(expected)
    assert sorted(cramped.counts.tolist() + rare_counts) == sorted(expected.values())


def test_scores_are_independent_of_broadcast_size(spark, model, cramped):
    texts = [
        random_text("held out", 2_000),
        random_text(1, 300, "west"),
        TRAINING_DOCS[0][1],
        None,
    ]
    docs_df = documents(spark, [*enumerate(texts), *[(None, texts[0])] * 2])
    expected = [pytest.approx(row) for row in rows(score_documents(docs_df, model))]
    assert rows(score_documents(docs_df, cramped)) == expected
    assert np.array_equal(cramped.weights, model.weights)


def test_empty_model_scores_eight_bits_per_byte(spark):
    empty_model = train_context_model(documents(spark, []), SMALL_CONTEXTS)
    assert rows(score_documents(documents(spark, [(1, "abc")]), empty_model)) == [
        (1, 32, 4, 8)
    ]
    assert score_documents(documents(spark, []), empty_model).count() == 0


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("common_words", [0, 20, 10**6])
def test_unigram_scores_match_reference_counts(spark, common_words):
    train_docs = TRAINING_DOCS[150:] + [(7, "Ä ä A a a\x0b\x1cb")]
    docs = list(
        enumerate([None, "", "ä Ä A \x1cb unseen unseen", random_text("x", 50_000)])
    )
    docs += [(9, TRAINING_DOCS[150][1])] * 2
    counts = Counter(token for _, text in train_docs for token in tokens(text))
    total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            counts.total(),
            pytest.approx(
                sum(math.log10((counts[token] + 1) / total) for token in tokens(text))
            ),
        )
        for doc_id, text in docs
    ]
    scores_df = compute_unigram_scores(
        documents(spark, docs), documents(spark, train_docs), common_words
    )
    assert rows(scores_df) == expected


def test_unigram_scores_handle_empty_inputs(spark):
    docs_df = documents(spark, [(None, "a b")])
    empty_df = documents(spark, [])
    assert rows(compute_unigram_scores(docs_df, empty_df)) == [(None, 3, 0, 0, 0.0)]
    assert rows(compute_unigram_scores(empty_df, docs_df)) == []
