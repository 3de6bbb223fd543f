"""Leaderboard tests using a small contest with hand-computed expected results."""

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from podium.contest import MAIN_CONTEST, Contest
from podium.operators import ranking
from podium.operators.eligibility import lookup_by_ids
from podium.operators.names import search_players
from podium.operators.prizes import clean_schedule
from podium.operators.scoring import score_events
from podium.plans import leaderboard, standings, what_if
from podium.plans.events import reward_draw_merge
from podium.sources.tables import Tables
from tests.support import (
    DRAW,
    EARLY_SIGNUP,
    UNLOCK,
    make_eligible_accounts,
    claim_event,
    draw_event,
    event,
    make_df,
    nested,
    rows,
)

START = MAIN_CONTEST.starts_at
END = MAIN_CONTEST.ends_at
CUTOFF = MAIN_CONTEST.signup_before
BOTH_PATHS_PAYLOAD = '{"output":{"purpleStones":{"amount":"60"},"rewards":{"purpleStones":{"amount":40}}}}'


@pytest.fixture
def folder(write_tables):
    events = [
        claim_event("10", 100, at=START),
        draw_event("10", 2, 3),
        claim_event("10", 999, at=END),
        claim_event("9", 999, at=START - timedelta(microseconds=1)),
        event("9", UNLOCK, BOTH_PATHS_PAYLOAD),
        event("9", DRAW, '{"output":[{"rarity":"2"},7,null,{}]}'),
        event("a", UNLOCK, nested(110)),
        draw_event("b", 2, 2),
        draw_event("c"),
        claim_event("d", ""),
        draw_event("e", 1),
        claim_event("f", "many"),
        claim_event(None, 4),
        draw_event(None, 2),
        *(claim_event(user, 500) for user in ("LiNe1", "late", "ghost", "007")),
    ]
    names = {
        "10": "Zed",
        "9": "amy",
        "a": "Secret Dino",
        "b": None,
        "d": "",
        "e": '<e>,"x"',
    }
    accounts = [(user, name, EARLY_SIGNUP) for user, name in names.items()]
    accounts += [
        *make_eligible_accounts("LiNe1", "007"),
        ("late", " ", CUTOFF),
        ("c", "secret dino", None),
    ]
    rules = (START, END, CUTOFF, Decimal("0.10"), 2)
    return write_tables(
        game_events=events,
        player_accounts=accounts,
        deny_list=[("\t007\xa0",), ("007",), ("late",), ("A",), (" ",), (None,)],
        prize_schedule=[(n, str(n), str(6000 // n), str(n)) for n in (1, 2, 3, 5, 6)],
        contests=[
            (1, "full", *rules, 9, 2),
            (2, "tiny", *rules, 2, 9),
            (3, "none", *rules, -1, 9),
        ],
    )


def test_rank_ties_break_by_name_and_ranks_missing_from_schedule_pay_zero(
    spark, folder
):
    assert rows(leaderboard.contest_payouts(spark, folder)) == [
        (1, "a", 110, 110, 0, "a", 6000, 1),
        (2, "amy", 110, 100, 1, "9", 3000, 2),
        (3, "Zed", 110, 100, 1, "10", 2000, 3),
        (4, "b", 0, 0, 2, "b", 0, 0),
        (5, '<e>,"x"', 0, 0, 0, "e", 1200, 5),
        (6, "d", 0, 0, 0, "d", 1000, 6),
    ]


@pytest.mark.parametrize("one_task_rows", [ranking.ONE_TASK_ROWS, 1])
def test_leaderboard_cutoff_ties_break_by_user_id(
    spark, folder, monkeypatch, many_tasks, one_task_rows
):
    monkeypatch.setattr(ranking, "ONE_TASK_ROWS", one_task_rows)
    contest = replace(MAIN_CONTEST, board_size=2, last_paid_rank=1)
    payouts_df = leaderboard.contest_payouts(spark, folder, contest)
    assert rows(payouts_df.select("rank", "username", "tokens")) == [
        (1, "a", 6000),
        (2, "Zed", 0),
    ]


def test_ineligibility_takes_precedence_over_deny_list(spark, folder):
    assert rows(leaderboard.exclusion_funnel(spark, folder)) == [(10, 7, 3, 1, 6, 3, 6)]
    excluded_df = leaderboard.account_eligibility(spark, folder).filter(
        "status != 'ok'"
    )
    assert rows(excluded_df) == [
        ("007", "name of 007", False, "denied"),
        ("LiNe1", "name of LiNe1", False, "excluded_prefix"),
        ("c", "secret dino", False, "no_signup_time"),
        ("late", " ", False, "late_signup"),
    ]


def test_empty_input_returns_zero_counts(spark, write_tables):
    folder = write_tables()
    assert rows(leaderboard.exclusion_funnel(spark, folder)) == [(0,) * 7]
    totals_df = leaderboard.prize_pool_totals(spark, folder)
    assert rows(totals_df) == [(0, 1000, 0, 0, 0, -500_000, -15_500)]


def test_lookups_preserve_request_order(spark, folder):
    eligible_players = leaderboard.eligible_player_lookup(spark, folder).collect()
    assert [row.user_id for row in eligible_players] == [
        "007",
        "a",
        "10",
        "9",
        "b",
        "d",
        "e",
    ]
    assert [row.ord for row in eligible_players] == [1, 5, 6, 7, 8, 9, 10]
    matched_accounts = lookup_by_ids(
        Tables(spark, folder).accounts, ["9", "ghost", "10"]
    ).collect()
    assert [(row.username, row.ord) for row in matched_accounts] == [
        ("amy", 1),
        ("Zed", 3),
    ]


def test_search_preserves_ranks(spark, folder):
    matches_df = search_players(leaderboard.contest_payouts(spark, folder), "zE")
    assert rows(matches_df.select("rank", "username")) == [(3, "Zed")]


def test_single_aggregation_matches_reward_draw_join(spark, folder):
    merged = rows(reward_draw_merge(spark, folder))
    assert merged[:2] == [(None, "draws", None, 1), (None, "rewards", 4, None)]
    joined = [
        (user, purple or 0, legendaries or 0)
        for user, _, purple, legendaries in merged[2:]
    ]
    assert joined == rows(
        score_events(Tables(spark, folder).events.repartition(5)).drop("score")
    )


def test_scores_stay_exact_beyond_64_bits(spark):
    max_claim = claim_event("a", 2**63 - 1)
    events_df = make_df(
        spark,
        "game_events",
        [max_claim, max_claim, claim_event("a", -5), draw_event("a", 2, 2, 2)],
    )
    purple = 2**64 - 7
    assert rows(score_events(events_df)) == [("a", purple * Decimal("1.3"), purple, 3)]


def test_clean_schedule_keeps_entire_last_row_per_rank(spark):
    schedule_rows = [
        (9, " 1.0 ", "2,500.5", None),
        (1, "1", "10", "0.31"),
        (2, "2", "1e19", "0.005"),
        (3, "2147483647", "$4", "1e16"),
        *(
            (n, rank, "1", "1")
            for n, rank in enumerate(["0", "-1", "2.5", "2147483648", None], 10)
        ),
    ]
    assert rows(clean_schedule(make_df(spark, "prize_schedule", schedule_rows))) == [
        (1, 2501, 0, 9),
        (2, 0, Decimal("0.01"), 2),
        (2147483647, 0, 0, 3),
    ]


def test_tie_break_audit_includes_player_below_cutoff(spark, folder):
    audit_df = what_if.tie_break_audit(
        spark, folder, replace(MAIN_CONTEST, board_size=2)
    )
    assert rows(audit_df) == [
        ("10", 110, 2, 2, 2, 3000, 3000),
        ("9", 110, 2, 3, None, 0, 2000),
    ]


def test_rerunning_a_contest_replaces_only_its_rows(
    spark, folder, write_tables, tmp_path
):
    def get_paid_rows(payouts_df):
        return rows(
            payouts_df.filter("tokens > 0").select("contest_id", "rank", "user_id")
        )

    initial_df = standings.multi_contest_payouts(spark, folder, str(tmp_path))
    assert get_paid_rows(initial_df) == [
        (1, 1, "a"),
        (1, 2, "9"),
        (2, 1, "a"),
        (2, 2, "10"),
    ]
    rerun_df = standings.multi_contest_payouts(
        spark, write_tables(), str(tmp_path), rerun=[1]
    )
    assert get_paid_rows(rerun_df) == [(2, 1, "a"), (2, 2, "10")]


@pytest.mark.parametrize(
    "rules",
    [
        {"board_size": -1},
        {"bonus_rate": 0.1},
        {"bonus_rate": Decimal("0.125")},
        {"ends_at": datetime(2025, 9, 29)},
    ],
)
def test_invalid_rules_are_rejected(rules):
    with pytest.raises(ValueError):
        Contest(**rules)
