"""Erasure removes deleted players' rows from every data file."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from podium.plans.erasure import IncompleteErasureError, deleted_player_erasure
from podium.sources.store import StoredTable
from tests.support import (
    MID_CONTEST,
    make_eligible_accounts,
    after_mid_contest,
    claim_event,
    rows,
)


def change(change_id, user, hours, kind):
    return (change_id, user, after_mid_contest(hours=hours), kind, None, None)


def test_erasure_removes_rows_from_files_and_is_idempotent(
    spark, write_tables, tmp_path
):
    events = (
        [claim_event("1", 5)] * 2
        + [claim_event("01", 5)] * 2
        + [claim_event(None, 1), claim_event("back", 1)]
    )
    tables = {
        "game_events": [
            *events,
            claim_event("1", 1, at=None),
            claim_event("ghost", 1, at=after_mid_contest(days=1)),
        ],
        "wallet_links": [(1, "1", "w", MID_CONTEST)],
        "player_accounts": make_eligible_accounts("1", "01"),
    }
    changes = [change(1, "1", 1, "upsert"), change(2, "1", 1, "delete")]
    changes += [change(4, "back", 1, "delete"), change(3, "back", 2, "upsert")]
    changes += [change(5, "ghost", 1, "delete"), change(6, "01", 1, "DELETE")]
    folder = write_tables(**tables, account_changes=changes)

    assert rows(deleted_player_erasure(spark, folder, str(tmp_path))) == [
        ("game_events", None, 1, 1, 1, 0),
        ("game_events", date(2025, 9, 25), 6, 2, 1, 4),
        ("game_events", date(2025, 9, 26), 1, 1, 1, 0),
        ("player_accounts", date(2025, 9, 1), 2, 1, 1, 1),
        ("wallet_links", date(2025, 9, 25), 1, 1, 1, 0),
    ]
    files = sorted(tmp_path.rglob("*.parquet"))
    remaining_users = {
        user
        for file in files
        for user in pq.ParquetFile(file).read()["user_id"].to_pylist()
    }
    assert remaining_users == {"01", "back", None}

    deleted_player_erasure(spark, folder, str(tmp_path))
    assert sorted(tmp_path.rglob("*.parquet")) == files

    updated_folder = write_tables(
        **tables, account_changes=[*changes, change(7, "back", 3, "delete")]
    )
    with pytest.raises(IncompleteErasureError, match="period=2025-09-25"):
        deleted_player_erasure(spark, updated_folder, str(tmp_path))
    assert (
        StoredTable(spark, tmp_path / "game_events")
        .read()
        .filter("user_id = 'back'")
        .isEmpty()
    )
