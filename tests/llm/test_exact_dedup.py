"""Tests for streaming exact deduplication against a pure Python reference implementation."""

import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from podium.llm.exact_dedup import ExactDedupStream
from podium.sources.store import StoredTable
from tests.llm.support import random_text
from tests.support import arrow_table, rows

LONG_TEXT = random_text("long", 60_000)
FIRST_BATCH = [
    (5, "a b"),
    (3, "ab"),
    (9, None),
    (8, " \t\n\v\f\r"),
    (7, "a b"),
    (20, LONG_TEXT),
]
SECOND_BATCH = [
    (1, "a  b "),
    (2, " a b "),
    (6, ""),
    (None, "solo"),
    (4, "é"),
    (4, "é"),
    (21, LONG_TEXT + " "),
]
SECOND_BATCH += [(None, "é"), (22, LONG_TEXT + "x")]


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure("spark.sql.shuffle.partitions", 2)


def write_batch(folder, name, docs):
    folder.mkdir(exist_ok=True)
    table = arrow_table("doc_id bigint, text string, digest int, place int", docs)
    pq.write_table(table, folder / f"{name}.parquet")


def expected_groups(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    expected = []
    for group in groups.values():
        canonical_id = min(
            group, key=lambda doc: (-len(doc[1]), doc[0] is None, doc[0])
        )[0]
        expected += [
            (doc_id, canonical_id, len(group), doc_id == canonical_id)
            for doc_id, _ in group
        ]
    return rows(arrow_table("a bigint, b bigint, c bigint, d boolean", expected))


def test_recovers_state_after_restart_and_crash(spark, tmp_path, monkeypatch):
    inbox = tmp_path / "in box [1]"
    paths = (str(tmp_path / "in box [1]"), str(tmp_path / "job"))
    write_batch(inbox, "first", FIRST_BATCH)
    ExactDedupStream(spark, *paths).catch_up()

    def crash_after_writing(*args, original_append=StoredTable.append):
        original_append(*args)
        raise RuntimeError("stopped")

    write_batch(inbox, "second", SECOND_BATCH)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "append", crash_after_writing)
        ExactDedupStream(spark, *paths).catch_up()
    job = ExactDedupStream(spark, *paths).catch_up()

    groups = job.groups()
    assert rows(groups.drop("digest")) == expected_groups(FIRST_BATCH + SECOND_BATCH)
    assert groups.filter("doc_id = 1").first().digest == hashlib.sha256(b"ab").digest()
    assert (
        rows(job.verdicts().filter("doc_id IN (1, 2, 3, 5)").select("first_id"))
        == [(5,)] * 4
    )
    state = spark.read.format("statestore").load(f"{paths[1]}/state")
    assert state.count() == 7
    assert list(tmp_path.glob("job/state/state/0/*/*.changelog"))


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path):
    docs = [
        (doc_id, f"text {doc_id % 400}" + " " * (doc_id % 3)) for doc_id in range(1000)
    ]
    write_batch(tmp_path / "in", "first", docs[:500])
    write_batch(tmp_path / "in", "second", docs[500:])
    paths = str(tmp_path / "in"), str(tmp_path / "job")
    job = ExactDedupStream(spark, *paths, batch_bytes=1, digest_bytes=1).catch_up()
    assert job.verdicts().filter("collision IS NOT NULL").count() > 100
    assert rows(job.groups().drop("digest")) == expected_groups(docs)


def test_running_stream_ingests_new_files(spark, tmp_path):
    write_batch(tmp_path / "in", "first", [(2, "a b")])
    job = ExactDedupStream(spark, str(tmp_path / "in"), str(tmp_path / "job"))
    write_batch(tmp_path / "later", "second", [(1, "ab")])
    queries = job.start(interval="1 second")
    try:
        queries[0].processAllAvailable()
        (tmp_path / "later/second.parquet").rename(tmp_path / "in/second.parquet")
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert rows(job.groups().drop("digest")) == [(1, 2, 2, False), (2, 2, 2, True)]


def test_empty_input_returns_no_groups(spark, tmp_path):
    write_batch(tmp_path / "in", "empty", [])
    job = ExactDedupStream(
        spark, str(tmp_path / "in/empty.parquet"), str(tmp_path / "job")
    )
    assert job.catch_up().groups().count() == 0
