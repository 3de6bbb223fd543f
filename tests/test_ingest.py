"""Tests for the files and tables written by event log ingestion."""

import gzip
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from podium.sources import scratch
from podium.sources.store import StoredTable
from podium.streaming.ingest import EventIngest, event_log_ingest
from tests.support import (
    MID_CONTEST,
    after_mid_contest,
    claim_event,
    event,
    make_df,
    rows,
)


def load(job, batch, *events):
    events_df = make_df(job.spark, "game_events", list(events))
    job.apply(
        job.prepare(events_df.withColumn("bad_line", F.lit(None).cast("string"))), batch
    )


def test_event_files_are_compressed_and_temp_files_are_removed(
    spark, write_tables, tmp_path, monkeypatch
):
    # Other sessions may use the shared folder, so only check this session's files.
    scratch.shared_folder(spark)
    temp_folders = [
        tmp_path / "scratch",
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path),
    ]
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(temp_folders[0]))

    def list_temp_files():
        return {file for folder in temp_folders for file in folder.rglob("part-*")}

    events = [claim_event("a", n) for n in range(2_000)]
    files_before = list_temp_files()
    counts_df = event_log_ingest(spark, write_tables(game_events=events), str(tmp_path))
    assert rows(counts_df) == [
        (MID_CONTEST.date(), "ok", 2_000, 2_000, sum(len(row[4]) for row in events))
    ]

    compressed = [
        file.read_bytes() for file in tmp_path.glob("event_files/*/*.json.gz")
    ]
    decompressed = b"".join(map(gzip.decompress, compressed))
    assert decompressed.count(b"\n") == 2_000 and 5 * sum(map(len, compressed)) < len(
        decompressed
    )
    assert list_temp_files() <= files_before


def test_single_write_populates_events_and_quarantine(spark, tmp_path, monkeypatch):
    job = EventIngest(spark, str(tmp_path))
    writers = []

    def track_write(df):
        writers.append(DataFrameWriter(df))
        return writers[-1]

    monkeypatch.setattr(type(spark.range(0)), "write", property(track_write))
    load(
        job,
        0,
        claim_event("a", 1),
        claim_event("a", 2, at=after_mid_contest(days=1)),
        claim_event("a", "x"),
    )
    assert (job.result().count(), job.quarantine().count(), len(writers)) == (2, 1, 1)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["events", "quarantine"]
    partitions = sorted(
        path.parent.name for path in tmp_path.glob("events/*/write_id=*")
    )
    assert partitions == ["event_date=2025-09-25", "event_date=2025-09-26"]


def test_edge_case_rows_are_written_exactly_once_after_crash_between_commits(
    spark, tmp_path, monkeypatch
):
    job = EventIngest(spark, str(tmp_path))
    original_commit = StoredTable._commit
    valid = event("", "Other", None)
    blank = event(None, None, None, at=None)
    missing_time = claim_event("a", 1, at=None)
    missing_name = event("a", None, "")
    bad_amount = claim_event("a", "x")

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("the machine was lost")

    load(job, 0)
    assert rows(job.result()) == rows(job.quarantine()) == []
    mixed_events = [valid, valid, blank, blank, missing_time, missing_name]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="lost"):
        patch.setattr(StoredTable, "_commit", commit_then_fail)
        load(job, 1, *mixed_events)
    for batch, events in enumerate([mixed_events, [bad_amount], [valid]], 1):
        load(job, batch, *events)
    assert rows(job.result()) == [(*valid, MID_CONTEST.date())] * 3
    assert rows(job.quarantine()) == [
        *[(*blank, None, "no_user", None)] * 2,
        (*missing_time, None, "no_time", None),
        (*missing_name, None, "no_name", MID_CONTEST.date()),
        (*bad_amount, None, "bad_amount", MID_CONTEST.date()),
    ]
