"""Tests for the publishing job, its files and its plug-in queries. Unusual names are synthetic."""

import random
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from podium.contest import MAIN_CONTEST
from podium.operators.columns import MissingColumnError
from podium.plans import publishing
from tests.support import (
    EARLY_SIGNUP,
    make_eligible_accounts,
    after_mid_contest,
    claim_event,
    read_csv_records,
    rows,
)

SCORE_HEADER = ["userId", "score", "purple", "legendaries"]
BOARD_HEADER = ["username", "score", "purple", "legendaries", "userId"]


def test_missing_column_error_names_source_table(spark, write_tables):
    folder = write_tables(player_accounts=make_eligible_accounts("a"))
    path = Path(folder, "player_accounts.parquet")
    pq.write_table(pq.read_table(path).drop_columns("created_at"), path)
    with pytest.raises(MissingColumnError, match="player_accounts lacks created_at"):
        publishing.leaderboard_publish(spark, folder)


def test_failed_contest_keeps_previous_output_and_does_not_block_others(
    spark, write_tables, tmp_path
):
    def make_contest_row(contest_id, board_size):
        window = after_mid_contest(days=contest_id), after_mid_contest(
            days=contest_id + 1
        )
        return (
            contest_id,
            "",
            *window,
            MAIN_CONTEST.signup_before,
            Decimal(0),
            2,
            board_size,
            1,
        )

    def run_contests(events, contests):
        folder = write_tables(
            game_events=events,
            player_accounts=make_eligible_accounts("a", "b"),
            contests=contests,
        )
        return rows(publishing.strict_contest_runs(spark, folder, str(tmp_path)))

    events = [
        claim_event(user, 5, at=after_mid_contest(days=day))
        for user in "ab"
        for day in (1, 2)
    ]
    assert run_contests(events, [make_contest_row(1, 9)]) == [
        (1, "published", 0, None, 2, 2)
    ]
    invalid_event = claim_event(None, "x", at=after_mid_contest(days=1))
    contests = [
        make_contest_row(1, 1),
        make_contest_row(2, 1),
        make_contest_row(3, 1),
        make_contest_row(4, -1),
    ]
    assert run_contests([*events, invalid_event], contests) == [
        (1, "failed", 1, invalid_event[0], None, None),
        (2, "published", 0, None, 2, 1),
        (3, "empty", 0, None, 0, 0),
        (4, "failed", 0, None, None, None),
    ]
    assert len(read_csv_records(f"{tmp_path}/contest-1/board")) == 3
    assert read_csv_records(f"{tmp_path}/contest-3/board") == [BOARD_HEADER]
    assert not (tmp_path / "contest-4").exists()


def test_missing_deny_file_is_treated_as_empty(spark, write_tables, tmp_path):
    folder = write_tables(
        game_events=[claim_event("a", 1), claim_event("b", 2)],
        player_accounts=[(user, None, EARLY_SIGNUP) for user in "ab"],
        deny_list=[("b",)],
    )
    contest = replace(MAIN_CONTEST, board_size=1)
    missing_path = str(tmp_path / "missing.csv")
    leaderboard_df = publishing.leaderboard_publish(
        spark, folder, contest=contest, deny_csv=missing_path
    )
    assert rows(leaderboard_df) == [("b", 2, 2, 0, "b")]
