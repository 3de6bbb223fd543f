"""Word shingling and weighted MinHash signatures for estimating weighted Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from podium.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, concat_ranges, mix64
from podium.llm.frequencies import distinct_per_text
from podium.llm.text import WHITE_SPACE_TABLE, split_words

_SHINGLES_PER_STEP = 256


def shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, the per-text offsets and shingle counts.

    A text with fewer than ``shingle_size`` words, including an empty one, is padded to one shingle.
    """
    vocabulary, token_ids, offsets = split_words(texts, WHITE_SPACE_TABLE)
    tokens = vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))[
        token_ids
    ]
    lengths = np.diff(offsets)
    padding = np.maximum(shingle_size - lengths, 0)
    hashes = np.insert(hashes, offsets[1:].repeat(padding), 0)
    lengths = lengths + padding

    rolling_hashes = np.zeros(len(hashes) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += hashes[i : i + len(rolling_hashes)]
    shingle_counts = lengths - shingle_size + 1
    shingle_hashes = rolling_hashes[
        concat_ranges(lengths_to_offsets(lengths)[:-1], shingle_counts)
    ]
    return distinct_per_text(mix64(shingle_hashes), lengths_to_offsets(shingle_counts))


def compute_signature(
    elements: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return ``num_samples`` consistent weighted samples of a non-empty set as 64-bit hashes.

    Implements Ioffe's "Improved Consistent Sampling, Weighted Minhash and L1 Sketching". Random
    values are derived by hashing the element and the sample index, so every task draws the same
    values without a lookup table of all elements.
    """
    seeds = mix64(np.arange(1, num_samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    sample_idx = np.arange(num_samples)
    min_log_a = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(elements), _SHINGLES_PER_STEP):
        chunk = slice(start, start + _SHINGLES_PER_STEP)
        random_bits = mix64(seeds[:, None] + elements[chunk])
        uniform16 = _bits_to_uniforms(random_bits, np.uint16)
        uniform32 = _bits_to_uniforms(mix64(random_bits), np.uint32)
        r = -np.log(uniform16[0] * uniform16[1])
        beta = uniform16[2]
        c = np.maximum(-np.log(uniform32[0] * uniform32[1]), np.float32(1e-9))
        t = np.floor(np.log(weights[chunk]) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)

        min_idx = log_a.argmin(axis=1)
        candidates = (
            elements[chunk][min_idx]
            + t[sample_idx, min_idx].astype(np.int64).view(np.uint64) * GOLDEN_RATIO_64
        )
        signature = np.where(
            log_a[sample_idx, min_idx] < min_log_a, candidates, signature
        )
        min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
    return mix64(signature + seeds)


def _bits_to_uniforms(bits: np.ndarray, dtype: type) -> np.ndarray:
    """Split ``bits`` into ``dtype``-wide fields scaled to between 0 and 1, stacked on axis 0."""
    fields = np.moveaxis(bits.view(dtype).reshape(*bits.shape, -1), -1, 0)
    return (fields.astype(np.float32, order="C") + 0.5) * np.float32(
        1 / (np.iinfo(dtype).max + 1)
    )
