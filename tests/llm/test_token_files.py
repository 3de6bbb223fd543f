"""Test lossless token file round trips and the indexes used for lookups."""

import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from podium.llm.token_files import (
    Encoder,
    default_tokenizer,
    read_token_files,
    token_index,
    write_token_files,
)
from tests.llm.support import documents, random_text
from tests.support import rows

EDGE_CASE_STRINGS = [
    *"aZ9 \n\t\r'.%é×ж\x00\x85\xa0 　語🦕",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=20).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_writes_all_documents_sorted_by_id(spark, tmp_path, many_tasks):
    docs = [
        (None, "no id"),
        (-3, None),
        (0, ""),
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "é 🦕\n\n x"),
    ]
    docs += [(n, random_text(n, 30, "south")) for n in range(3, 200)] + [
        (2**40, random_text("x", 80_000))
    ]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    path = str(tmp_path / "tokens")
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in docs
    ]
    write_token_files(documents(spark, Random(1).sample(docs, len(docs))), path)

    files = sorted(Path(path).glob("*.orc"))
    stored_rows = [row for file in files for row in orc.read_table(file).to_pylist()]
    assert len(files) > 1
    assert stored_rows == [
        {"doc_id": doc[0], "ids": ids} for doc, ids in zip(docs, expected_ids)
    ]

    offsets = accumulate(map(len, expected_ids), initial=0)
    assert rows(token_index(spark, path)) == [
        (doc[0], start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc, start, ids in zip(docs, offsets, expected_ids)
    ]


def test_stripes_are_read_in_parallel_and_lookups_skip_row_groups(
    spark, tmp_path, configure
):
    doc_ids = Random(1).sample(range(20_000), 20_000)
    path = str(tmp_path / "tokens")
    docs_df = documents(spark, [(n, random_text(n, 8)) for n in doc_ids]).coalesce(1)
    write_token_files(docs_df, path, by_id=False, stripe_bytes=2**16)
    [file] = Path(path).glob("*.orc")
    assert (
        orc.ORCFile(file).nstripes > 2 and orc.ORCFile(file).row_index_stride == 1_000
    )

    configure("spark.sql.files.maxPartitionBytes", 2**16)
    assert (
        read_token_files(spark, path)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 2
    )
    assert [
        row[1] for row in rows(token_index(spark, path).select("start", "doc_id"))
    ] == doc_ids

    # The IDs are in random order, so only the Bloom filters can prune row groups.
    lookup_df = read_token_files(spark, path, [10_000])
    assert [row.doc_id for row in lookup_df.collect()] == [10_000]
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 3_000


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "tokens"))
    assert token_index(spark, str(tmp_path / "tokens")).count() == 0
