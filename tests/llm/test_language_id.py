"""Tests for language identification on held-out texts."""

import numpy as np
import pytest

from podium.llm.language_id import (
    TrainingConfig,
    filter_by_language_confidence,
    predict_language,
    train_language_model,
)
from tests.llm.support import SYLLABLES, documents, random_text
from tests.support import rows

DOC_COUNTS_BY_LANG = {"north": 600, "south": 60, "west": 12}
LABELLED_DOCS = [
    (n, random_text(n, 80, lang), lang)
    for lang, count in DOC_COUNTS_BY_LANG.items()
    for n in range(count)
]
UNUSABLE_DOCS = [
    (None, None, "east"),
    (1, "12 34", "east"),
    (2, random_text(2, 50), None),
]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(spark, LABELLED_DOCS + LABELLED_DOCS[:5] + UNUSABLE_DOCS)
    return train_language_model(docs_df, TrainingConfig(rows_per_language=100))


def predict_languages(spark, model, texts):
    docs_df = documents(spark, list(enumerate(texts)))
    predictions = docs_df.select(
        "doc_id", predict_language(spark, model).alias("guess")
    )
    return [row[1:] for row in rows(predictions.select("doc_id", "guess.*"))]


def test_classifies_held_out_texts_including_rare_language(spark, model):
    labels = [language for language in SYLLABLES for _ in range(50)]
    predictions = predict_languages(
        spark,
        model,
        [random_text(f"new {n}", 30, lang) for n, lang in enumerate(labels)],
    )
    assert model.languages == tuple(SYLLABLES)
    assert [(lang, rejected) for lang, _, rejected in predictions] == [
        (lang, False) for lang in labels
    ]


def test_classifies_long_text_without_truncation(spark, model):
    text = random_text(1, 20_000, "south") + " " + random_text(2, 80_000, "west")
    assert predict_languages(spark, model, [text])[0][0] == "west"


def test_rejects_non_alphabetic_text_and_unknown_scripts(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " 12 … 34 € 🦕"])
        == [("und", 0.0, True)] * 3
    )
    predictions = predict_languages(
        spark, model, ["совсем другой язык " * 20, "完全不同的语言" * 20]
    )
    assert all(lang in SYLLABLES and rejected for lang, _, rejected in predictions)


def test_confidence_matches_accuracy_when_labels_are_noisy(spark):
    flipped_labels = {"north": "south", "south": "north"}
    noisy_docs = [
        (n, random_text(n, 60, lang), flipped_labels[lang] if n % 4 == 0 else lang)
        for lang in flipped_labels
        for n in range(500)
    ]
    noisy_model = train_language_model(documents(spark, noisy_docs))
    _, scores = noisy_model.predict(
        [random_text(f"new {n}", 60).encode() for n in range(200)]
    )
    assert scores.mean() == pytest.approx(0.75, abs=0.1)


def test_training_is_deterministic_regardless_of_partitioning(spark, model):
    docs_df = documents(spark, (LABELLED_DOCS + LABELLED_DOCS[:5])[::-1]).repartition(7)
    retrained_model = train_language_model(
        docs_df, TrainingConfig(rows_per_language=100)
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_confidence_filter_returns_accepted_rows_unchanged(spark, model):
    clean = [
        (None, random_text("a", 40)),
        (1, random_text("b", 40)),
        (1, random_text("b", 40)),
    ]
    filtered_df = filter_by_language_confidence(
        documents(spark, [*clean, (2, None), (3, "...")]), model
    )
    assert rows(filtered_df) == rows(documents(spark, clean))
    assert filter_by_language_confidence(documents(spark, []), model).count() == 0


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    assert predict_languages(spark, empty_model, ["some words"]) == [("und", 0.0, True)]
