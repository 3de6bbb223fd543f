"""Test substring deduplication against a brute-force index of every byte window."""

import re
from random import Random

import pytest

from podium.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import documents, replace_words, random_text


def brute_force(docs, window_size):
    ranked_docs = [
        (2**63 if n is None else n, n, (text or "").encode()) for n, text in docs
    ]
    min_rank_by_window, expected = {}, []
    for rank, _, data in ranked_docs:
        for start in range(len(data) - window_size + 1):
            window = data[start : start + window_size]
            min_rank_by_window[window] = min(min_rank_by_window.get(window, rank), rank)
    for rank, doc_id, data in ranked_docs:
        mask = bytearray(b"k" * len(data))
        for start in range(len(data) - window_size + 1):
            if min_rank_by_window[data[start : start + window_size]] < rank:
                mask[start : start + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        retained_bytes = bytes(
            byte for byte, flag in zip(data, mask) if flag == ord("k")
        )
        expected.append((doc_id, len(data), spans, retained_bytes))
    return sorted(expected, key=repr)


def run_substring_dedup(spark, docs, *args, **kwargs):
    results = remove_duplicate_substrings(
        documents(spark, docs), *args, **kwargs
    ).collect()
    as_tuples = (
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in results
    )
    return sorted(as_tuples, key=repr)


@pytest.mark.parametrize("sizes", [{}, {"index_bytes": 6_000, "shard_bytes": 30_000}])
def test_dedup_matches_brute_force_across_index_and_shard_sizes(spark, sizes):
    passage = random_text("passage", 60)
    long_text = random_text("long", 50_000, "west")
    phrase = random_text("own", 20)
    texts = [
        None,
        "",
        "short",
        "short",
        f"<{passage}>",
        passage[:49],
        f"[{passage[5:55]}]",
    ]
    texts += [
        passage[:30],
        passage[30:70],
        f"{phrase} {phrase}",
        long_text,
        long_text[-500:] + "|" + long_text[:500],
    ]
    texts += [
        replace_words(passage, 20, 40),
        f"<{passage}>",
        "a" * 400,
        "b" + "a" * 49,
        "a" * 900,
    ]
    texts += ["é" + "語" * 20 + "é", "©" + "語" * 20 + "è", "\x00" * 60, "\x00" * 61]
    texts += [
        f"{random_text(n, 4)} {passage[:45]} {random_text(n % 40, 4)}"
        for n in range(100)
    ]
    docs = [(n - 5, text) for n, text in enumerate(texts)]
    docs += [
        (None, passage),
        (None, random_text("nameless", 30)),
        *[(500, random_text("twice", 30))] * 2,
    ]
    docs += [(500, random_text("twice", 30) + "!")]
    assert run_substring_dedup(
        spark, Random(1).sample(docs, len(docs)), **sizes
    ) == brute_force(docs, 50)


@pytest.mark.parametrize("size", [3, 13])
def test_dense_repeats_match_brute_force_across_window_sizes(spark, size):
    rng = Random(size)
    docs = [(n, "".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(150)]
    assert run_substring_dedup(spark, docs, size, index_bytes=3_000) == brute_force(
        docs, size
    )


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == []
