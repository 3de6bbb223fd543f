"""Tests for benchmark decontamination against a brute-force n-gram matching reference."""

import re
from os.path import commonprefix
from random import Random

import pytest

from podium.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    find_longest_matches,
)
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import make_df, rows

BENCHMARK_ITEM = random_text("item", 40)
BENCHMARK_ITEMS = [
    (2, BENCHMARK_ITEM),
    (10, BENCHMARK_ITEM),
    (3, "Short, odd É item"),
    (4, None),
    (5, "?!"),
    (6, "la " * 30),
]
BENCHMARK_ITEMS += [
    (2, BENCHMARK_ITEM),
    (None, "nameless thing"),
    (7, random_text("other", 25)),
]


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def part(start, end):
    return " ".join(BENCHMARK_ITEM.split()[start:end])


TEXTS = [
    None,
    "",
    BENCHMARK_ITEM.upper().replace(" ", "_\n"),
    f"{random_text(1, 9)} {part(3, 15)} {random_text(2, 9)}",
    f"{random_text(3, 247)} {part(3, 16)}",
    f"{part(3, 16)} {random_text(4, 248)}",
    f"{part(0, 20)} {part(10, 35)} short odd É item, short odd é item",
    f"{random_text(5, 60_000)} {part(27, 40)}",
    "la " * 500 + "a nameless thing",
    part(0, 7),
    part(7, 14),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(make_df(spark, "item_id bigint, text string", items))


def expected_row(doc_id, text):
    tokens = words(text)
    hits = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        n = min(len(words(item)), 13)
        ngrams = {
            tuple(words(item)[i : i + n]) for i in range(len(words(item)) - n + 1)
        }
        for start in range(len(tokens) - n + 1 if n else 0):
            if tuple(tokens[start : start + n]) in ngrams:
                hits.update(range(start, start + n))
                matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        doc_id,
        len(tokens),
        len(hits),
        item_ids,
        bool(hits) and 20 * len(hits) >= len(tokens),
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 700, "block_bytes": 400}])
def test_contamination_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    docs = [(None, BENCHMARK_ITEM), *enumerate(TEXTS)]
    result_df = measure_contamination(
        documents(spark, docs + docs[:4]), benchmark(spark), **sizes
    )
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert rows(result_df.select(*columns)) == [expected_row(*doc) for doc in docs]


def test_longest_matches_have_correct_lengths_and_offsets(spark):
    rng = Random(1)
    texts, items = (
        [" ".join(rng.choices("ab", k=60)) for _ in range(n)] for n in (20, 3)
    )
    docs_df = documents(spark, list(enumerate(texts)))
    items_df = benchmark(spark, list(enumerate(items)))
    matches = rows(
        find_longest_matches(docs_df, items_df, min_words=1, shard_bytes=300)
    )
    assert len(matches) == 180
    for item_id, item_start, length, doc_id, doc_start in matches:
        item_suffix = words(items[int(item_id)])[item_start:]
        doc_suffixes = (
            text.encode().split()[start:] for text in texts for start in range(60)
        )
        assert length == max(
            len(commonprefix([item_suffix, suffix])) for suffix in doc_suffixes
        )
        assert (
            words(texts[doc_id])[doc_start : doc_start + length] == item_suffix[:length]
        )


def test_drops_only_contaminated_rows(spark):
    clean = [
        (1, random_text(1, 50)),
        (1, random_text(1, 50)),
        (None, random_text(2, 50)),
        (2, None),
        (3, TEXTS[5]),
    ]
    docs_df = documents(
        spark, [*clean, (1, BENCHMARK_ITEM), (None, BENCHMARK_ITEM), (4, TEXTS[4])]
    )
    assert rows(drop_contaminated(docs_df, benchmark(spark))) == rows(
        documents(spark, clean)
    )
    assert rows(drop_contaminated(docs_df, benchmark(spark, []))) == rows(docs_df)
    assert drop_contaminated(documents(spark, []), benchmark(spark)).count() == 0
