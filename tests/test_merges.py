"""Tests for incrementally maintained tables and the payment jobs."""

import random
from datetime import date

import pytest

from podium.contest import MAIN_CONTEST
from podium.operators import merges
from podium.operators.ranking import top_n_by_id
from podium.plans import maintenance, payments
from podium.sources.store import KeyedTable, StoredTable
from tests.support import (
    EARLY_SIGNUP,
    make_eligible_accounts,
    after_mid_contest,
    claim_event,
    read_csv_records,
    draw_event,
    make_df,
    rows,
)


def change(change_id, user, hours, name, kind="upsert"):
    return (change_id, user, after_mid_contest(hours=hours), kind, name, EARLY_SIGNUP)


def test_merge_scores_applies_legendary_bonus_retroactively_and_is_idempotent(
    spark, tmp_path
):
    reward = claim_event("a", 50)
    batches = {
        1: [reward, reward, claim_event("b", 1)],
        2: [claim_event("c", 2)],
        3: [draw_event("a", 2)],
    }
    for batch_id in (1, 3, 3, 2, 1):
        table = KeyedTable(spark, tmp_path, ["user_id"])
        merges.merge_scores(
            table, make_df(spark, "game_events", batches[batch_id]), batch_id
        )
    assert rows(table.read()) == [
        ("a", 110, 100, 1, 3),
        ("b", 1, 1, 0, 1),
        ("c", 2, 2, 0, 2),
    ]


def test_late_event_rewrites_only_its_date_partition(spark, tmp_path):
    table = StoredTable(spark, tmp_path, partition_by="event_date")
    initial_events = [
        claim_event("a", 1),
        claim_event("b", 2),
        claim_event("a", 4, at=after_mid_contest(days=1)),
    ]
    merges.merge_daily_totals(table, make_df(spark, "game_events", initial_events), 0)
    affected_partition, unaffected_partition = table.folders()
    for _ in range(2):
        merges.merge_daily_totals(
            table, make_df(spark, "game_events", [claim_event("a", 8)]), 1
        )
    assert (
        unaffected_partition in table.folders()
        and affected_partition not in table.folders()
    )
    assert rows(
        table.read().select("event_date", "user_id", "purple", "last_batch")
    ) == [
        (date(2025, 9, 25), "a", 9, 1),
        (date(2025, 9, 25), "b", 2, 0),
        (date(2025, 9, 26), "a", 4, 0),
    ]


@pytest.mark.parametrize(
    "job",
    [
        maintenance.score_table_upsert,
        maintenance.daily_totals_refresh,
        payments.payout_ledger_corrections,
    ],
)
def test_rerun_processes_only_new_events(spark, write_tables, tmp_path, job):
    events = [
        claim_event("a", 10),
        claim_event("b", 5),
        claim_event("a", 1, received=after_mid_contest(days=6)),
    ]
    static_tables = {
        "player_accounts": make_eligible_accounts("a", "b"),
        "prize_schedule": [(1, "1", "9", "1")],
    }
    result = rows(
        job(spark, write_tables(game_events=events, **static_tables), str(tmp_path))
    )
    # The second event's received timestamp predates the previous run.
    for late_event in (
        claim_event("b", 100, received=after_mid_contest(days=9)),
        claim_event("a", 200, received=after_mid_contest(days=7)),
    ):
        events.append(late_event)
        folder = write_tables(game_events=events, **static_tables)
        previous_result = result
        result = rows(job(spark, folder, str(tmp_path)))
        assert previous_result != result == rows(job(spark, folder))
    files = sorted(tmp_path.rglob("*"))
    assert rows(job(spark, folder, str(tmp_path))) == result
    assert sorted(tmp_path.rglob("*")) == files


def test_merge_leaders_matches_full_ranking_with_few_full_scans(spark, tmp_path):
    rng, table, scores, full_scans = (
        random.Random(3),
        StoredTable(spark, tmp_path),
        {},
        [],
    )
    schema = "username string, score int, purple int, legendaries int, user_id string"

    def make_players_df(ids):
        return make_df(
            spark, schema, [(user, scores[user], 0, 0, user) for user in ids]
        )

    def load_all_players():
        full_scans.append(True)
        return make_players_df(scores)

    top_ids = []
    for batch_id in range(8):
        changes = {
            str(rng.randrange(40)): rng.randrange(9)
            for _ in range(3 if top_ids else 40)
        }
        changes |= dict.fromkeys(top_ids[:2], -1)
        scores |= changes
        changed_ids_df = make_players_df(changes).select("user_id")
        leaders_df = merges.merge_leaders(
            table,
            changed_ids_df,
            make_players_df(changes),
            load_all_players,
            3,
            batch_id,
        )
        top_ids = sorted(scores, key=lambda user: (-scores[user], user))[:3]
        assert [row.user_id for row in top_n_by_id(leaders_df, 3).collect()] == top_ids
    assert 0 < len(full_scans) < 4


def test_leader_cutoff_persists_when_cutoff_player_drops_out(spark, tmp_path):
    table, scores = StoredTable(spark, tmp_path), {}

    def make_players_df(ids):
        schema = (
            "username string, score int, purple int, legendaries int, user_id string"
        )
        return make_df(
            spark, schema, [(user, scores[user], 0, 0, user) for user in ids]
        )

    for batch_id, changes in enumerate(
        [{"a": 9, "b": 8, "c": 7, "d": 6}, dict.fromkeys("abc", 0)]
    ):
        scores |= changes
        sources = (
            make_players_df(changes).select("user_id"),
            make_players_df(changes),
            lambda: make_players_df(scores),
        )
        leaders_df = merges.merge_leaders(table, *sources, 1, batch_id)
    assert top_n_by_id(leaders_df, 1).first().user_id == "d"


def test_stale_changes_do_not_overwrite_or_restore_accounts(spark, tmp_path):
    newer = [
        change(5, "a", 2, None, "delete"),
        change(7, "b", 2, None),
        change(6, "b", 2, "lost"),
    ]
    older = [change(8, "a", 1, "back"), change(9, "b", 1, "old")]
    older.append(change(1, "n", 1, "new", kind="DELETE"))
    table = KeyedTable(spark, tmp_path, ["user_id"])
    for changes in (newer, older, newer + older):
        merges.init_accounts_table(
            table,
            make_df(spark, "player_accounts", make_eligible_accounts("a", "b", "c")),
        )
        merges.merge_accounts(table, make_df(spark, "account_changes", changes))
    accounts_df = merges.read_active_accounts(table).select(
        "user_id", "username", "in_snapshot"
    )
    assert rows(accounts_df) == [
        ("b", None, True),
        ("c", "name of c", True),
        ("n", "new", False),
    ]


def test_name_history(spark, write_tables, many_tasks):
    changes = [
        change(1, "a", 1, "Secret Dino"),
        change(2, "a", 2, "Ann"),
        change(2, "a", 2, "Ann"),
        change(3, "a", 2, "Bo"),
        change(4, "a", 3, None, "delete"),
        change(5, "a", 4, None, "delete"),
        change(6, "a", 5, "Bo"),
        change(7, "unknown", 1, None, "delete"),
    ]
    folder = write_tables(player_accounts=[("a", None, None)], account_changes=changes)
    assert rows(maintenance.display_name_history(spark, folder)) == [
        ("a", 1, "a", None, after_mid_contest(hours=2)),
        ("a", 2, "Ann", after_mid_contest(hours=2), after_mid_contest(hours=2)),
        ("a", 3, "Bo", after_mid_contest(hours=2), after_mid_contest(hours=3)),
        ("a", 4, "Bo", after_mid_contest(hours=5), None),
    ]


def test_deny_list_merge_is_idempotent(spark, write_tables, tmp_path):
    folder = write_tables(
        deny_list=[(" 01",), ("01",), ("main",)],
        site_files=[(site, site, "deny", None, "userid\n01\n01\n1") for site in (1, 2)],
        player_accounts=make_eligible_accounts("1"),
    )
    for _ in range(2):
        merged = rows(maintenance.deny_list_merge(spark, folder, str(tmp_path)))
        assert merged == [
            ("01", True, 2, False),
            ("1", False, 2, True),
            ("main", True, 0, False),
        ]
        header, *ids = read_csv_records(tmp_path)
        assert (header, sorted(ids)) == (["userid"], [["01"], ["1"], ["main"]])


def test_merge_ledger_keeps_only_final_winners(spark, tmp_path):
    ledger = KeyedTable(spark, tmp_path / "ledger", ["user_id"])
    corrections = StoredTable(spark, tmp_path / "corrections")
    provisional = [("a", 1, 30), ("b", 2, 20), ("c", 3, 10)]
    final = [("a", 1, 30), ("c", 2, 20), ("d", 3, 10)]
    for revision, winners in [(0, provisional), (1, final), (1, final), (2, final)]:
        winners_df = make_df(spark, "user_id string, rank int, tokens bigint", winners)
        merges.merge_ledger(ledger, corrections, winners_df, revision)
    assert rows(ledger.read()) == final
    adjustments_df = corrections.read().filter("revision > 0 AND action != 'keep'")
    assert rows(
        adjustments_df.select("revision", "user_id", "action", "tokens_due")
    ) == [
        (1, "b", "delete", -20),
        (1, "c", "update", 10),
        (1, "d", "insert", 10),
    ]


def test_prize_is_held_when_wallet_is_removed_or_linked_late(
    spark, write_tables, tmp_path
):
    folder = write_tables(
        game_events=[claim_event(user, 9 - i) for i, user in enumerate("abcd")],
        player_accounts=make_eligible_accounts(*"abcd"),
        prize_schedule=[(rank, str(rank), "10", "1") for rank in range(1, 5)],
        wallet_links=[
            (1, "a", "old", after_mid_contest(hours=1)),
            (2, "a", "shared", after_mid_contest(hours=1)),
            (3, "b", "shared", after_mid_contest(hours=1)),
            (4, "c", "old", after_mid_contest(hours=1)),
            (5, "c", "", after_mid_contest(hours=2)),
            (6, "d", "late", MAIN_CONTEST.ends_at),
        ],
    )
    transfers_df = payments.wallet_transfers(spark, folder, str(tmp_path))
    assert rows(transfers_df) == [(None, 2, 3, 20, 2), ("shared", 2, 1, 20, 2)]
    assert read_csv_records(tmp_path / "transfers")[1:] == [
        ["shared", "2", "1", "20", "2.00"]
    ]
    assert sorted(record[1] for record in read_csv_records(tmp_path / "held")[1:]) == [
        "c",
        "d",
    ]


def test_export_evidence_raises_on_mismatched_totals(spark, tmp_path):
    events_df = make_df(
        spark,
        "game_events",
        [claim_event("a", 5), claim_event("a", "x"), claim_event("other", 1)],
    )
    schema = "user_id string, rank int, purple bigint, legendaries bigint"
    payments.export_evidence(
        events_df, make_df(spark, schema, [("a", 1, 5, 0)]), str(tmp_path)
    )
    assert rows(spark.read.parquet(str(tmp_path)).select("user_id", "purple")) == [
        ("a", 5)
    ]
    with pytest.raises(payments.EvidenceMismatchError, match="rank 1"):
        payments.export_evidence(
            events_df, make_df(spark, schema, [("a", 1, 6, 0)]), str(tmp_path)
        )
