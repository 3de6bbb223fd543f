"""Tests for lossless WARC round trips and the global sort order of the capture index."""

import gzip
import hashlib
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from podium.llm.capture_index import (
    read_capture_histories,
    loser_tree_merge,
    write_capture_index,
)
from podium.llm.warc import read_archives, write_archives
from tests.llm.support import with_clashing_columns
from tests.support import after_mid_contest, make_df, rows


def pages(spark, data):
    schema = "page_id bigint, url string, html string, fetched_at timestamp"
    return with_clashing_columns(make_df(spark, schema, data))


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(spark, tmp_path):
    repeated, small = "é" * 50, "s" * 99
    # This payload mimics a WARC record boundary.
    tricky = "\x00\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    html = {
        9: repeated,
        4: repeated,
        None: repeated,
        1: small,
        2: small,
        3: None,
        5: "",
        6: tricky,
    }
    html[7] = "long " * 4_000_000
    data = [
        (n, f"http://a.test/{n}", text, after_mid_contest(microseconds=1))
        for n, text in html.items()
    ]
    data += [
        data[0],
        (10, None, "x", None),
        (11, "http://a.test/ \r\nPage-ID: 0", "x", None),
    ]
    path = str(tmp_path / "archives")
    write_archives(
        pages(spark, data),
        path,
        crawled_at=after_mid_contest(days=1),
        records_per_file=2,
    )

    def expected_record(page_id, url, text, fetched_at):
        payload = (text or "").encode()
        is_revisit = page_id in (9, None)
        url = {10: "about:blank", 11: "http://a.test/%20%0D%0APage-ID:%200"}.get(
            page_id, url
        )
        digest = hashlib.sha256(payload).hexdigest()
        fields = ("revisit", 4, None) if is_revisit else ("response", None, payload)
        return (
            fields[0],
            page_id,
            url,
            fetched_at or after_mid_contest(days=1),
            len(payload),
            digest,
            *fields[1:],
        )

    records = rows(read_archives(spark, path))
    assert sorted((record[3:] for record in records), key=hash) == sorted(
        (expected_record(*page) for page in data), key=hash
    )
    for file, offset, length, *_ in records:
        content = Path(file.removeprefix("file:")).read_bytes()
        header, _, block = gzip.decompress(content[offset : offset + length]).partition(
            b"\r\n\r\n"
        )
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert gzip.decompress(content).endswith(b"\r\n\r\n")


def test_index_stores_one_sorted_history_per_url(spark, tmp_path):
    rng = Random(1)
    hosts = ["busy"] * 5 + ["a", "b", "é", "z"]
    captures = [
        (n, rng.choice(hosts), after_mid_contest(hours=rng.randrange(50)))
        for n in range(600)
    ]
    data = [
        (n, f"https://www.{host}.test/", "page", fetched_at)
        for n, host, fetched_at in captures
    ]
    archive_dir = str(tmp_path / "archives")
    index_dir = tmp_path / "index"
    write_archives(pages(spark, data), archive_dir, records_per_file=40)
    write_capture_index(
        read_archives(spark, archive_dir, False), str(index_dir), range_captures=50
    )

    files = sorted(index_dir.glob("*.parquet"))
    index_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    keys = [
        (row["url_key"], row["fetched_us"], row["file"], row["offset"])
        for row in index_rows
    ]
    assert (
        keys == sorted(keys)
        and max(pq.read_metadata(file).num_rows for file in files) < 150
    )

    columns = ("position", "url_key", "fetched_at", "capture_no", "captures")
    sorted_captures = sorted(
        (f"test,{host})/", fetched_at) for _, host, fetched_at in captures
    )
    urls = [url for url, _ in sorted_captures]
    assert rows(read_capture_histories(spark, str(index_dir)).select(*columns)) == [
        (n + 1, url, fetched_at, n + 1 - urls.index(url), urls.count(url))
        for n, (url, fetched_at) in enumerate(sorted_captures)
    ]


@pytest.mark.parametrize("message", ["is damaged", "ends inside"])
def test_read_raises_on_corrupt_archive(spark, tmp_path, message):
    write_archives(
        pages(spark, [(1, "http://a.test", "intact")]).coalesce(1), f"{tmp_path}/good"
    )
    [content] = [file.read_bytes() for file in tmp_path.glob("good/part-*")]
    # Corrupt the archive by altering its payload or truncating it.
    altered = gzip.compress(gzip.decompress(content).replace(b"intact", b"broken"))
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad/a.warc.gz").write_bytes(
        altered if message == "is damaged" else content[:-20]
    )
    with pytest.raises(PythonException, match=message):
        read_archives(spark, f"{tmp_path}/bad").collect()


def test_empty_input_returns_no_capture_histories(spark, tmp_path):
    write_archives(pages(spark, []).drop("fetched_at"), f"{tmp_path}/archives")
    write_capture_index(
        read_archives(spark, f"{tmp_path}/archives"), f"{tmp_path}/index"
    )
    assert read_capture_histories(spark, f"{tmp_path}/index").count() == 0
