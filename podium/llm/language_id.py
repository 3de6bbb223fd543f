"""Language identification from averaged subword embeddings.

Each word is split into byte n-grams, which are hashed to rows of an embedding table. A text is
represented by its mean embedding, and a linear softmax classifier predicts the language (Joulin
et al., "Bag of Tricks for Efficient Text Classification"). The probabilities are then calibrated
on held-out documents, so that one confidence threshold works for both short and long texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.arrays import GOLDEN_RATIO_64, sliding_uint64, lengths_to_offsets
from podium.llm.tasks import ship_library, chunk_text_batches
from podium.llm.text import NON_LETTER_TABLE, text_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_SUBWORD_BYTES = (2, 3, 4, 6)
_BATCH_PASSAGES = 32
_CHUNK_BYTES = 2**16


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    About ``rows_per_language`` labelled documents are sampled per language, with the total capped
    at twice the expected sample size. Each contributes a passage of up to ``passage_chars``
    characters from a random offset. These two settings bound memory use during training.
    """

    rows_per_language: int = 500
    passage_chars: int = 4_000
    bucket_bits: int = 18
    dimensions: int = 16
    steps_per_language: int = 200
    learning_rate: float = 8.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. A text's logits are scaled by ``sharpness * n / (n + half_length)``,
    where n is its subword count. Calibration sets ``sharpness`` and ``half_length``."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0

    def logits(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and subword count of each text."""
        buckets, offsets = _hash_subwords(texts, len(self.embeddings))
        return _mean_pool(self.embeddings, buckets, offsets) @ self.output, np.diff(
            offsets
        )

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        scale = (
            self.sharpness
            * subword_counts
            / np.maximum(subword_counts + self.half_length, 1)
        )
        return _softmax(logits * scale[:, None])

    def predict(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability. Ties go to the first."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        logits, subword_counts = self.logits(texts)
        probs = self.probabilities(logits, subword_counts)
        labels = np.array(self.languages)[probs.argmax(axis=1)]
        return np.where(subword_counts > 0, labels, UNDETERMINED), probs.max(axis=1) * (
            subword_counts > 0
        )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit and calibrate a model on a bounded sample of the labelled documents.

    Only rows with a non-null ``lang`` and at least one letter in ``text`` are sampled, and passages
    are deduplicated. If no rows qualify, the model has no languages.
    """
    sample = _sample_passages(docs, config)
    languages = tuple(sorted(sample))
    train_passages, holdout_passages = [], []
    for language in languages:
        passages = sorted(
            sample[language], key=lambda passage: (zlib.crc32(passage), passage)
        )
        holdout_size = len(passages) // 5
        train_passages.append(passages[holdout_size:])
        holdout_passages.append(passages[:holdout_size] or passages)

    rng = np.random.default_rng(config.seed)
    # Zero-initialize the embeddings so that unseen subwords do not favor any language.
    model = LanguageModel(
        languages,
        np.zeros((2**config.bucket_bits, config.dimensions), np.float32),
        rng.normal(0, config.dimensions**-0.5, (config.dimensions, len(languages))),
    )
    if len(languages) < 2:
        return model
    _fit_sgd(model, train_passages, config, rng)
    return _calibrate(model, holdout_passages, rng)


def predict_language(
    spark: SparkSession, model: LanguageModel, min_confidence: float = 0.65
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``rejected`` computed from the full ``text``.

    ``score`` is the calibrated probability, and texts below ``min_confidence`` are rejected. Null,
    empty and letter-free texts get ``und`` with score 0, as do all texts if the model has no
    languages. Ties are broken by language name. No other column is read, so null ids, duplicate
    rows and extra columns do not affect the result.
    """
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = chunk_text_batches(
                [pa.record_batch({"text": texts})], _CHUNK_BYTES
            )
            predictions = [
                broadcast_model.value.predict(chunk["text"].to_pylist())
                for chunk in chunks
            ]
            labels, scores = map(np.concatenate, zip(*predictions))
            columns = [pa.array(labels, pa.string()), scores, scores < min_confidence]
            yield pa.StructArray.from_arrays(
                columns, ["lang_pred", "score", "rejected"]
            )

    return predict(F.when(_has_letter(), text_bytes()).otherwise(F.lit(b"")))


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.65
) -> DataFrame:
    """Return the rows that `predict_language` does not reject, preserving all columns.

    Rows are scored independently, so duplicates are all kept or all dropped. Empty input produces
    empty output.
    """
    return docs.filter(
        ~predict_language(docs.sparkSession, model, min_confidence)["rejected"]
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_passages(docs: DataFrame, config: TrainingConfig) -> dict[str, set[bytes]]:
    labelled = docs.select("doc_id", "lang", "text").filter(
        F.isnotnull("lang") & _has_letter()
    )
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    row_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    rank = F.pmod(row_hash, F.lit(2**52)) / 2**52 * F.col("count")
    num_starts = F.greatest(F.length("text") - config.passage_chars + 1, F.lit(1))
    start = (F.pmod(F.xxhash64(row_hash), num_starts) + 1).cast("int")
    passage = F.substring("text", start, config.passage_chars).cast("binary")
    sampled = (
        labelled.join(
            F.broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        .filter(rank < config.rows_per_language)
        .select(rank.alias("rank"), "lang", passage.alias("passage"))
        .orderBy("rank", "lang")
        .limit(2 * config.rows_per_language * len(lang_counts))
    )
    passages_by_lang = {}
    for row in sampled.collect():
        passages_by_lang.setdefault(row.lang, set()).add(bytes(row.passage))
    return passages_by_lang


def _hash_subwords(
    texts: Sequence[bytes], num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding index of every subword, with per-text offsets.

    A subword may include the spaces around its word, but never extends into another word.
    """
    normalized = [
        b" ".join([b"", *text.translate(NON_LETTER_TABLE).split()]) for text in texts
    ]
    buffer = b"".join([*normalized, b" "])
    space_idx = np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" "))
    max_lengths = np.repeat(space_idx[1:] + 1, np.diff(space_idx)) - np.arange(
        len(buffer) - 1
    )
    windows = sliding_uint64(buffer)[:-1]
    buckets = np.empty((len(windows), len(_SUBWORD_BYTES)), np.int32)
    for column, length in enumerate(_SUBWORD_BYTES):
        buckets[:, column] = (windows >> (64 - 8 * length)) * GOLDEN_RATIO_64 >> (
            65 - num_buckets.bit_length()
        )
    subword_counts = np.searchsorted(_SUBWORD_BYTES, max_lengths, side="right")
    offsets = lengths_to_offsets(subword_counts)[
        lengths_to_offsets([len(text) for text in normalized])
    ]
    return buckets[max_lengths[:, None] >= _SUBWORD_BYTES], offsets


def _mean_pool(
    embeddings: np.ndarray, buckets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    sums = np.zeros((len(offsets) - 1, embeddings.shape[1]))
    for text_idx, (start, end) in enumerate(zip(offsets, offsets[1:])):
        for chunk_start in range(start, end, _CHUNK_BYTES):
            vectors = embeddings.take(
                buckets[chunk_start : min(chunk_start + _CHUNK_BYTES, end)], axis=0
            )
            sums[text_idx] += np.einsum("ij->j", vectors)
    return sums / np.maximum(np.diff(offsets), 1)[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sample_excerpts(
    passages: list[list[bytes]], count: int, max_bytes: int, rng: np.random.Generator
) -> tuple[list[bytes], np.ndarray]:
    """Sample labelled excerpts of 16 to ``max_bytes`` bytes, uniformly across languages."""
    labels = rng.integers(len(passages), size=count)
    excerpts = []
    for label, (passage_frac, start_frac, length_frac) in zip(
        labels, rng.random((count, 3))
    ):
        passage = passages[label][int(passage_frac * len(passages[label]))]
        length = int(16 * (max_bytes / 16) ** length_frac)
        start = int(start_frac * max(len(passage) - length + 1, 0))
        excerpts.append(passage[start : start + length])
    return excerpts, labels


def _fit_sgd(
    model: LanguageModel,
    passages: list[list[bytes]],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy in place using SGD, decaying the learning rate linearly to zero."""
    embeddings = model.embeddings
    output = model.output
    num_steps = config.steps_per_language * len(passages)
    for lr in np.linspace(config.learning_rate, 0, num_steps, endpoint=False):
        excerpts, labels = _sample_excerpts(passages, _BATCH_PASSAGES, 256, rng)
        buckets, offsets = _hash_subwords(excerpts, len(embeddings))
        hidden = _mean_pool(embeddings, buckets, offsets)
        counts = np.diff(offsets)
        errors = -_softmax(hidden @ output)
        errors[np.arange(len(labels)), labels] += 1
        updates = (lr * errors @ output.T / np.maximum(counts, 1)[:, None]).astype(
            np.float32
        )
        flat_idx = buckets[:, None] * config.dimensions + np.arange(config.dimensions)
        np.add.at(
            embeddings.reshape(-1),
            flat_idx.ravel(),
            updates.repeat(counts, axis=0).ravel(),
        )
        output += lr / _BATCH_PASSAGES**2 * hidden.T @ errors


def _calibrate(
    model: LanguageModel, passages: list[list[bytes]], rng: np.random.Generator
) -> LanguageModel:
    """Grid-search for the logit scaling that minimizes cross-entropy on held-out excerpts."""
    batches = [_sample_excerpts(passages, 100, 1_024, rng) for _ in range(20)]
    labels = np.concatenate([labels for _, labels in batches])
    logits, subword_counts = map(
        np.concatenate, zip(*(model.logits(excerpts) for excerpts, _ in batches))
    )
    # Label smoothing prevents unbounded confidence when the sample is classified perfectly.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(passages))[labels] * (1 - smoothing) + smoothing / len(
        passages
    )

    def loss(candidate: LanguageModel) -> float:
        return -(
            targets * np.log(candidate.probabilities(logits, subword_counts) + 1e-300)
        ).sum()

    grid = product(np.geomspace(0.05, 8, 23), (0, 8, 16, 32, 64, 128, 256))
    return min((replace(model, sharpness=s, half_length=h) for s, h in grid), key=loss)
