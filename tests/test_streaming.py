"""Tests for streaming jobs with late data, restarts and crashes. Malformed records are synthetic."""

import json
from dataclasses import replace
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from podium.contest import MAIN_CONTEST
from podium.sources.json_lines import JSON_LINES, stream_event_files
from podium.sources.store import KeyedTable, StoredTable
from podium.sources.tables import Tables
from podium.streaming.activity import BurstAlertStream, SessionStream
from podium.streaming.boards import BoardStream, PayoutStream, SitePayoutStream
from podium.streaming.delivery import DedupStream, RoutingStream
from podium.streaming.ingest import EventIngest
from podium.streaming.job import read_stream
from podium.streaming.replay import replay
from podium.streaming.scores import MilestoneStream, ScoreStream
from tests.support import (
    EARLY_SIGNUP,
    MID_CONTEST,
    make_eligible_accounts,
    after_mid_contest,
    arrow_table,
    claim_event,
    draw_event,
    event,
    make_df,
    rows,
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that writes one input file per non-empty table and runs the job to completion.

    With ``crash``, an initial run fails right after its first table commit and the job is restarted.
    """
    file_counter = count()
    original_commit = StoredTable._commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("the machine was lost")

    def run_job(job, crash=False, **tables):
        for name, records in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            if records:
                pq.write_table(
                    arrow_table(name, records),
                    tmp_path / name / str(next(file_counter)),
                )
        streams = [read_stream(spark, name, str(tmp_path / name)) for name in tables]
        if crash:
            with monkeypatch.context() as patch:
                patch.setattr(StoredTable, "_commit", commit_then_fail)
                with pytest.raises(StreamingQueryException, match="lost"):
                    job.start(*streams).awaitTermination()
        job.start(*streams).awaitTermination()
        return job.result()

    return run_job


def get_file_row_counts(table):
    data_dirs = map(Path, table.folders())
    return [
        pq.read_metadata(file).num_rows
        for data_dir in data_dirs
        for file in data_dir.glob("*.parquet")
    ]


def test_payout_stream_deletes_expired_versions(spark, write_tables, deliver, out):
    job = PayoutStream(
        Tables(spark, write_tables(player_accounts=make_eligible_accounts("a"))), out
    )
    job.keep_versions = 1
    deliver(job, game_events=[claim_event("a", 5)])
    leaderboard_df = deliver(job, crash=True, game_events=[claim_event("a", 7)])
    assert rows(leaderboard_df.select("user_id", "score")) == [("a", 12)]
    assert len(list(Path(out, "payouts").glob("write_id=*"))) == 1


def test_player_reenters_leaderboard_with_cumulative_score(
    spark, write_tables, deliver, out
):
    tables = Tables(
        spark, write_tables(player_accounts=make_eligible_accounts("a", "b"))
    )
    job = PayoutStream(tables, out, replace(MAIN_CONTEST, board_size=1))

    def run_batch(*events, crash=False):
        return rows(deliver(job, crash, game_events=events).select("user_id", "score"))

    assert run_batch(claim_event("a", 10), claim_event("b", 8)) == [("a", 10)]
    assert run_batch(claim_event("b", 4), crash=True) == [("b", 12)]
    assert run_batch(claim_event("b", -3)) == [("a", 10)]
    totals_df = job.totals.read().select("user_id", "score", "events")
    assert rows(totals_df) == [("a", 10, 1), ("b", 9, 3)]


def test_only_large_batches_of_totals_are_split_across_files(
    spark, configure, write_tables, deliver, out
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    job = PayoutStream(
        Tables(spark, write_tables(player_accounts=make_eligible_accounts("7"))), out
    )
    job._opened["totals"] = KeyedTable(spark, f"{out}/totals", job.keys, buckets=1)
    for num_players in (10, 4_000):
        leaderboard_df = deliver(
            job, game_events=[claim_event(str(n), 3) for n in range(num_players)]
        )
    assert rows(leaderboard_df.select("user_id", "score")) == [("7", 6)]
    small_batch_count, *large_batch_counts = get_file_row_counts(
        StoredTable(spark, f"{out}/totals")
    )
    assert (
        small_batch_count == 10
        and sum(large_batch_counts) == 4_000
        and max(large_batch_counts) <= 1_500
    )


def test_score_compaction_is_split_across_tasks(
    spark, configure, many_tasks, deliver, out
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    job = ScoreStream(spark, out)
    user_ids = sorted(map(str, range(4_000)))
    job._opened["totals"] = KeyedTable(
        spark, f"{out}/totals", job.keys, compact_after=2, buckets=1
    )
    for amount in (3, 4):
        scores_df = deliver(
            job, game_events=[claim_event(user_id, amount) for user_id in user_ids]
        )
    assert rows(scores_df.select("user_id", "score")) == [
        (user_id, 7) for user_id in user_ids
    ]
    file_row_counts = get_file_row_counts(StoredTable(spark, f"{out}/totals"))
    assert sum(file_row_counts) == 4_000 and max(file_row_counts) <= 1_500


def test_account_changes_refresh_leaderboard_without_new_events(
    spark, write_tables, deliver, out
):
    job = BoardStream(
        Tables(spark, write_tables(player_accounts=make_eligible_accounts("a"))), out
    )

    def run_batch(events, changes, crash=False):
        result_df = deliver(job, crash, game_events=events, account_changes=changes)
        return rows(result_df.select("username", "score"))

    deletion = (2, "a", after_mid_contest(hours=2), "delete", None, None)
    assert (
        run_batch([claim_event("a", 9), claim_event("new", 5)], [deletion], crash=True)
        == []
    )
    late_upserts = [
        (n, user_id, MID_CONTEST, "upsert", "Nia", EARLY_SIGNUP)
        for n, user_id in [(3, "a"), (4, "new")]
    ]
    assert run_batch([], late_upserts) == [("Nia", 5)]


def test_leaderboard_stream_reads_each_batch_once(spark, write_tables, tmp_path, out):
    job = BoardStream(
        Tables(spark, write_tables(player_accounts=make_eligible_accounts("a"))), out
    )
    batch = {
        "game_events": [claim_event("a", 1) for _ in range(9)],
        "account_changes": [(1, "a", MID_CONTEST, "upsert", "Ann", EARLY_SIGNUP)],
    }
    for name, records in batch.items():
        (tmp_path / name).mkdir()
        pq.write_table(arrow_table(name, records), tmp_path / name / "0")
    query = job.start(
        *(read_stream(spark, name, str(tmp_path / name)) for name in batch)
    )
    query.awaitTermination()
    assert rows(job.result().select("username", "score")) == [("Ann", 9)]
    # numInputRows counts a row on every read, so rescanning the batch would inflate the total.
    assert sum(progress.numInputRows for progress in query.recentProgress) == 10


def test_leaderboard_stream_handles_malformed_rows_and_denylist_removal(
    spark, write_tables, deliver, out
):
    accounts = make_eligible_accounts("a", "banned", "LINE1")
    tables = Tables(
        spark, write_tables(player_accounts=accounts, deny_list=[("banned",), (None,)])
    )
    job = BoardStream(tables, out)
    reward = claim_event("a", 4)
    null_name_upsert = (1, "a", MID_CONTEST, "upsert", None, EARLY_SIGNUP)

    def run_batch(events, changes):
        result_df = deliver(job, game_events=events, account_changes=changes)
        return rows(result_df.select("position", "username", "score"))

    events = [reward, reward, event(None, None, None, at=None)]
    events += [claim_event(user_id, 9) for user_id in (None, "", "banned", "LINE1")]
    assert run_batch(events, [null_name_upsert, null_name_upsert, (None,) * 6]) == [
        (1, "a", 8)
    ]
    job.tables = Tables(spark, write_tables(player_accounts=accounts))
    assert run_batch([event("banned", "Other", None)], []) == [
        (1, "name of banned", 9),
        (2, "a", 8),
    ]


def test_leaderboard_stream_includes_only_scoring_events(
    spark, write_tables, deliver, out
):
    accounts = make_eligible_accounts("a", "idle", "zero")
    job = BoardStream(Tables(spark, write_tables(player_accounts=accounts)), out)
    events = [
        claim_event("a", 5, at=MAIN_CONTEST.starts_at),
        draw_event("a", MAIN_CONTEST.bonus_rarity),
    ]
    for user_id in ("a", "idle"):
        events += [
            claim_event(user_id, 7, at=created_at)
            for created_at in (EARLY_SIGNUP, MAIN_CONTEST.ends_at, None)
        ]
        events += [
            claim_event(user_id, "x"),
            draw_event(user_id),
            draw_event(user_id, MAIN_CONTEST.bonus_rarity, "x"),
        ]
    leaderboard_df = deliver(
        job,
        crash=True,
        game_events=[*events, claim_event("zero", 0)],
        account_changes=[],
    )
    assert rows(leaderboard_df.select("user_id", "purple", "legendaries")) == [
        ("a", 5, 1),
        ("zero", 0, 0),
    ]


def test_site_files_may_arrive_in_either_order(spark, deliver, out):
    job = SitePayoutStream(spark, out)
    leaderboard_csv = "username\nx\ny"
    prizes_csv = "rank,tokens,usd\n1,7,1"

    def run_batch(*files, crash=False):
        return rows(
            deliver(job, crash, site_files=files).select("site_id", "rank", "tokens")
        )

    batch_1 = [(site_id, site_id, "board", None, leaderboard_csv) for site_id in (1, 3)]
    batch_1.append((2, 2, "prizes", None, prizes_csv))
    assert run_batch(*batch_1) == [(1, 1, 0), (1, 2, 0), (3, 1, 0), (3, 2, 0)]
    batch_2 = [
        (4, 1, "prizes", None, prizes_csv),
        (5, 2, "board", None, leaderboard_csv),
        (6, 3, "board", None, ""),
    ]
    assert run_batch(*batch_2, crash=True) == [
        (1, 1, 7),
        (1, 2, 0),
        (2, 1, 7),
        (2, 2, 0),
    ]


def test_dedup_drops_duplicates_across_batches_but_keeps_retries(spark, deliver, out):
    job = DedupStream(spark, out)
    original = claim_event("a", 1)
    null_event = event(None, None, None, at=None)
    retry = claim_event("a", 1)
    deliver(job, game_events=[original, original, null_event])
    assert rows(deliver(job, True, game_events=[null_event, retry, original])) == [
        original,
        null_event,
        retry,
    ]


def test_dedup_shuffles_each_batch_once(spark, out, monkeypatch, capsys):
    job = DedupStream(spark, out)
    real_append = StoredTable.append
    events = [claim_event("a", 1), claim_event("b", 2)]

    def explain_and_append(table, new_events_df, batch):
        new_events_df.explain()
        real_append(table, new_events_df, batch)

    job.apply(make_df(spark, "game_events", events[:1]), 0)
    monkeypatch.setattr(StoredTable, "append", explain_and_append)
    job.apply(make_df(spark, "game_events", events * 2), 1)
    assert capsys.readouterr().out.count("Exchange") == 1
    assert rows(job.result()) == events


def test_late_duplicate_reads_only_its_date_partition(spark, deliver, out, tmp_path):
    job = DedupStream(spark, out)
    events = [claim_event("a", 1, at=after_mid_contest(days=day)) for day in range(6)]
    deliver(job, game_events=events[:5])
    file_backups = {
        file: file.read_bytes()
        for file in tmp_path.glob("out/*/*09-2[6-9]/*/*.parquet")
    }
    # Temporarily corrupt the intermediate date partitions so the batch fails unless they are pruned.
    for file in file_backups:
        file.write_text("not Parquet")
    deliver(job, game_events=[events[0], events[5]])
    for file, content in file_backups.items():
        file.write_bytes(content)
    assert len(file_backups) == 4 and rows(job.result()) == events


def test_events_are_routed_by_first_matching_rule(spark, write_tables, deliver, out):
    input_dir = write_tables(
        player_accounts=make_eligible_accounts("a", "b"), deny_list=[("b",), ("ghost",)]
    )
    events = [
        claim_event(None, "x"),
        claim_event(None, 1),
        claim_event("ghost", 1),
        claim_event("b", 1),
        claim_event("a", 1),
    ]
    routed_df = deliver(
        RoutingStream(Tables(spark, input_dir), out), True, game_events=events
    )
    assert [
        row[1:] for row in rows(routed_df.select("event_id", "route", "fault"))
    ] == [
        ("faulty", "bad_amount"),
        *((route, None) for route in ("no_user", "ineligible", "denied", "kept")),
    ]


def test_late_reward_triggers_alerts_for_its_event_time_windows(spark, deliver, out):
    job = BurstAlertStream(spark, out)
    assert (
        rows(
            deliver(
                job,
                game_events=[claim_event("a", 1, at=after_mid_contest(minutes=3))] * 19,
            )
        )
        == []
    )
    alerts_df = deliver(
        job, True, game_events=[claim_event("a", "x", at=after_mid_contest(seconds=59))]
    )
    assert rows(alerts_df) == [
        ("a", after_mid_contest(minutes=-1), 20),
        ("a", MID_CONTEST, 20),
    ]


def test_late_event_merges_sessions(spark, deliver, out):
    job = SessionStream(spark, out)

    def run_batch(*minute_offsets, crash=False):
        events = [
            claim_event("a", 1, at=after_mid_contest(minutes=offset))
            for offset in minute_offsets
        ]
        return rows(deliver(job, crash, game_events=events))

    assert len(run_batch(0, 60, 200)) == 3
    assert run_batch(30, 30, -10, crash=True) == [
        ("a", after_mid_contest(minutes=-10), after_mid_contest(minutes=60), 5),
        ("a", after_mid_contest(minutes=200), after_mid_contest(minutes=200), 1),
    ]


def test_each_milestone_is_emitted_once(spark, deliver, out):
    job = MilestoneStream(spark, out)
    duplicate_claim = claim_event("a", 50)
    negative_claim = claim_event("a", -90)
    deliver(
        job,
        game_events=[
            duplicate_claim,
            duplicate_claim,
            negative_claim,
            claim_event("b", 95),
        ],
    )
    large_claim = claim_event("a", 20_000)
    bonus_draw = draw_event("b", 2)
    milestones_df = deliver(
        job, True, game_events=[large_claim, bonus_draw, claim_event("a", -20_000)]
    )
    assert rows(milestones_df.drop("received_at")) == [
        ("a", 100, duplicate_claim[0]),
        ("a", 1000, large_claim[0]),
        ("a", 10_000, large_claim[0]),
        ("b", 100, bonus_draw[0]),
    ]


def test_ingest_preserves_values_and_loads_each_file_once(spark, tmp_path, out):
    valid_event = event("", "Other", '{bad "é"\n', at=after_mid_contest(microseconds=1))
    input_dir = tmp_path / "inbox"
    events_df = make_df(
        spark, "game_events", [valid_event, valid_event, claim_event(None, "x")]
    )
    events_df.write.options(**JSON_LINES.write_options).json(str(input_dir))
    invalid_timestamp_line = json.dumps({"event_id": 1, "created_at": "yesterday"})
    (input_dir / "extra.json").write_text(f"cut of\n{invalid_timestamp_line}\n")

    job = EventIngest(spark, out)
    for _ in range(2):
        job.start(stream_event_files(spark, str(input_dir))).awaitTermination()
    assert rows(job.result().select(*events_df.columns)) == [valid_event, valid_event]
    assert rows(job.quarantine().select("status", "bad_line")) == [
        ("bad_line", "cut of"),
        ("bad_line", invalid_timestamp_line),
        ("no_user", None),
    ]


def test_replay_handles_empty_input_and_rejects_reused_output_directory(
    spark, write_tables, out
):
    tables = Tables(spark, write_tables())
    assert rows(replay(DedupStream(spark, out), tables, "game_events")) == []
    with pytest.raises(FileExistsError):
        replay(DedupStream(spark, out), tables, "game_events")
