"""Tests for reports on small synthetic event logs, checked against hand-computed results."""

import json
import math
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from unittest.mock import Mock

import pytest

from podium.contest import MAIN_CONTEST, utc_datetime
from podium.functions.times import DAY, HOUR
from podium.operators import metrics
from podium.plans import (
    abuse,
    engagement,
    events,
    quality,
    rings,
    sites,
    standings,
    what_if,
)
from podium.plans.publishing import leaderboard_restart
from podium.plans.review import winner_review_queue
from podium.streaming.scores import stream_hourly_activity
from tests.support import (
    CLAIM,
    DRAW,
    MID_CONTEST,
    UNLOCK,
    make_eligible_accounts,
    claim_event,
    read_csv_records,
    direct,
    draw_event,
    event,
    nested,
    rows,
)

START = MAIN_CONTEST.starts_at
END = MAIN_CONTEST.ends_at
TICK = timedelta(microseconds=1)
SMALL_CONTEST = replace(MAIN_CONTEST, board_size=3, last_paid_rank=2)

# Final scores: c 110, a 100, b 96, d 75. "banned" and "late" score higher but are ineligible.
CONTEST_TABLES = {
    "game_events": [
        *(claim_event("a", 100, at=START), claim_event("a", 1000, at=END)),
        *(
            claim_event("b", 80, at=START + DAY - TICK),
            draw_event("b", 2, 2, at=START + DAY),
        ),
        claim_event("c", 90, at=START + 2 * DAY),
        claim_event("c", 20, at=END - TICK, received=END + 6 * HOUR),
        *(claim_event("d", 50, at=START), draw_event("d", *[2] * 5, at=START)),
        *(claim_event("banned", 500, at=START), claim_event("late", 200, at=START)),
    ],
    "player_accounts": [
        *make_eligible_accounts(*"abcd", "banned"),
        ("late", None, SMALL_CONTEST.signup_before),
    ],
    "deny_list": [("banned",)],
    "prize_schedule": [(n, str(n), str(40 - 10 * n), str(4 - n)) for n in (1, 2, 3)],
    "wallet_links": [
        (n, *link, MID_CONTEST)
        for n, link in enumerate(
            [("a", "x"), ("banned", "x"), ("banned", "y"), ("c", "y")]
        )
    ],
    "contests": [
        (1, "", START, END, SMALL_CONTEST.signup_before, Decimal("0.10"), 2, 3, 2),
        (
            2,
            "",
            START,
            START + DAY,
            SMALL_CONTEST.signup_before,
            Decimal("0.50"),
            2,
            2,
            1,
        ),
    ],
}


@pytest.fixture
def race(write_tables):
    return write_tables(**CONTEST_TABLES)


def test_daily_standings(spark, race):
    actual = rows(standings.daily_standings(spark, race, SMALL_CONTEST))
    assert [row for row in actual if row[0] not in (4, 5)] == [
        *[
            (1, 1, "a", 100, None, None),
            (1, 2, "b", 80, None, None),
            (1, 3, "d", 75, None, None),
        ],
        *[(2, 1, "a", 100, 1, 0), (2, 2, "b", 96, 2, 0), (2, 3, "d", 75, 3, 0)],
        *[(3, 1, "a", 100, 1, 0), (3, 2, "b", 96, 2, 0), (3, 3, "c", 90, None, None)],
        *[(6, 1, "c", 110, 3, 2), (6, 2, "a", 100, 1, -1), (6, 3, "b", 96, 2, -1)],
    ]


def test_season_standings(spark, race):
    assert rows(standings.season_standings(spark, race)) == [
        ("a", 3, 2, 1, 2, 20, 2),
        ("b", 4, 1, 0, 3, 0, 0),
        ("c", 1, 1, 1, 1, 30, 3),
        ("d", 2, 1, 1, 1, 30, 3),
    ]


def test_score_concentration(spark, race):
    assert rows(standings.score_concentration(spark, race)) == [
        (1, 1, 110, 110, 110, 0, pytest.approx(110 / 381)),
        (26, 1, 100, 100, 100, 0, pytest.approx(210 / 381)),
        (51, 1, 96, 96, 96, 16, pytest.approx(306 / 381)),
        (76, 1, 75, 75, 75, 25, 1),
    ]


def test_deny_list_impact(spark, race):
    assert rows(what_if.deny_list_impact(spark, race, SMALL_CONTEST)) == [
        ("a", False, 2, 3, 20, 0, 20),
        ("banned", True, None, 1, 0, 30, -30),
        ("c", False, 1, 2, 30, 20, 10),
    ]


def test_higher_bonus_rate_moves_unranked_player_onto_leaderboard(spark, race):
    unchanged = [(1, "c", 110, 30, 1, 0), (2, "a", 100, 20, 2, 0)]
    assert [
        row[1:] for row in rows(what_if.bonus_rate_what_if(spark, race, SMALL_CONTEST))
    ] == [
        *unchanged * 3,
        *[(1, "b", 112, 30, 3, 30), (2, "c", 110, 20, 1, -10)],
        *[(1, "d", 175, 30, None, 30), (2, "b", 160, 20, 3, 20)],
    ]


def test_signup_cutoff_is_exclusive(spark, race):
    assert rows(what_if.signup_cutoff_what_if(spark, race, SMALL_CONTEST)) == [
        (date(2025, 9, 1), 0, 0, 2, 0, None),
        (date(2025, 9, 13), 4, 0, 0, 0, 100),
        (date(2025, 9, 14), 5, 1, 1, 30, 110),
        (date(2025, 9, 24), 5, 1, 1, 30, 110),
    ]


def test_grace_period_end_is_exclusive(spark, race):
    result_df = what_if.grace_period_what_if(spark, race, SMALL_CONTEST, hours=(6, 7))
    assert rows(result_df) == [(6, 4, 1, 1, 30, 96), (7, 4, 0, 0, 0, 100)]


def test_ring_includes_players_linked_through_denied_player(spark, race):
    assert rows(
        rings.one_prize_per_ring(spark, race, SMALL_CONTEST).drop("username")
    ) == [
        (1, "c", 110, 30, 3, 1),
        (2, "b", 96, 20, 2, 0),
        (3, "d", 75, 0, 0, 0),
    ]


def test_interrupted_refresh_preserves_previous_leaderboard(spark, race, tmp_path):
    result_df = leaderboard_restart(spark, race, str(tmp_path), SMALL_CONTEST)
    assert rows(result_df.select("stage", "user_id", "score")) == [
        *[("resumed", "a", 100), ("resumed", "b", 96), ("resumed", "c", 110)],
        *[("stopped", "a", 100), ("stopped", "b", 96), ("stopped", "c", 90)],
    ]
    assert [record[-1] for record in read_csv_records(tmp_path / "board")] == [
        "userId",
        "c",
        "a",
        "b",
    ]


def test_review_queue_prioritizes_winner_with_more_signals(spark, write_tables):
    burst_events = (
        [claim_event("a", 0) for _ in range(8)]
        + [claim_event("a", 1)] * 2
        + [claim_event("a", 0)]
    )
    folder = write_tables(
        **{
            **CONTEST_TABLES,
            "game_events": CONTEST_TABLES["game_events"] + burst_events,
        }
    )
    queue = winner_review_queue(spark, folder, contest=SMALL_CONTEST).toArrow()
    assert rows(queue.drop_columns(["username", "risk"])) == [
        (1, 2, "a", 20, None, 10, 0, 1, 3, 1, 3),
        (2, 1, "c", 30, None, None, 0, 0, 3, 1, 1),
    ]
    assert all(0 <= risk <= 1 for risk in queue["risk"].to_pylist())


def test_review_queue_parses_full_event_log_once(spark, write_tables, monkeypatch):
    def make_reward_event(user, amount, created_at):
        payload = {"input": {"challengeId": 7}, **json.loads(direct(amount))}
        return event(user, CLAIM, json.dumps(payload), at=created_at)

    pre_contest_events = [
        make_reward_event(user, amount, START - DAY)
        for user, amount in zip("xyc", (1, 1, 50))
    ]
    folder = write_tables(
        **{
            **CONTEST_TABLES,
            "game_events": CONTEST_TABLES["game_events"] + pre_contest_events,
        }
    )
    monkeypatch.setattr(
        metrics, "_reading_steps", parse_spy := Mock(wraps=metrics._reading_steps)
    )
    queue_df = winner_review_queue(spark, folder, contest=SMALL_CONTEST)
    assert rows(queue_df.select("rank", "user_id", "outsized_rewards")) == [
        (1, "c", 1),
        (2, "a", 0),
    ]
    # The second call parses only the winners' events.
    assert parse_spy.call_count == 2


def test_reward_source_rollup(spark, write_tables):
    reward = {"purpleStones": {"amount": 5}}
    dual_reward_event = event(
        "a", CLAIM, json.dumps({"output": {**reward, "rewards": reward}}), at=START
    )
    game_events = [
        dual_reward_event,
        dual_reward_event,
        event("b", UNLOCK, nested(-3), at=START + DAY),
        claim_event("c", 0),
    ]
    game_events += [claim_event(None, 9), claim_event("a", 9, at=END)]
    assert rows(
        events.reward_source_rollup(spark, write_tables(game_events=game_events))
    ) == [
        (None, None, None, 5, 2, 17),
        *[(1, None, None, 4, 1, 20), (1, CLAIM, None, 4, 1, 20)],
        *[(1, CLAIM, "direct", 2, 1, 10), (1, CLAIM, "nested", 2, 1, 10)],
        *[
            (2, None, None, 1, 1, -3),
            (2, UNLOCK, None, 1, 1, -3),
            (2, UNLOCK, "nested", 1, 1, -3),
        ],
    ]
    assert (
        rows(
            events.reward_source_rollup(
                spark, write_tables(game_events=[claim_event("c", 0)])
            )
        )
        == []
    )


def test_draw_rarity_rates(spark, write_tables):
    payload = json.dumps(
        {"input": {"banner": "x"}, "output": [{"rarity": 2}] * 3 + [7]}
    )
    game_events = [event("a", DRAW, payload)] * 2 + [
        event(None, DRAW, payload, at=None)
    ]
    game_events += [draw_event("b", 1), draw_event("b", "broken", 1)]
    assert rows(
        events.draw_rarity_rates(spark, write_tables(game_events=game_events))
    ) == [
        (None, 1, 1, 1, 1, 1),
        ("x", None, 3, 2, 1, 0.25),
        ("x", 2, 9, 2, 1, 0.75),
    ]


def test_file_header_check(spark, write_tables):
    files = [
        ("prizes", " USD ;rank;Rank;tokens;note\n1;2;3;4;5\n1;2"),
        ("prizes", "rank,coins,usd"),
        ("board", 'score,userId\n"1,5",a'),
        ("prizes", None),
        ("deny", "userid"),
    ]
    folder = write_tables(
        site_files=[
            (n, n, kind, None, content) for n, (kind, content) in enumerate(files)
        ]
    )
    assert rows(sites.file_header_check(spark, folder)) == [
        (0, "ok", "", 2, 2, 1),
        (1, "rejected", "tokens", 1, 0, 0),
        (2, "defaulted", "username,purple,legendaries", 0, 1, 0),
        (3, "empty", "rank,tokens,usd", 0, 0, 0),
    ]


def test_distinguishes_exact_duplicates_from_retries(spark, write_tables):
    game_events = [claim_event("a", 10)] * 3 + [
        claim_event("a", 10),
        draw_event("a", 2),
        draw_event("a", 2),
    ]
    game_events += [claim_event("b", -4)] * 2 + [
        claim_event("c", 1),
        claim_event("c", 1, at=MID_CONTEST + TICK),
    ]
    game_events += [event("d", CLAIM, None), event("d", CLAIM, None)]
    assert rows(
        quality.duplicate_event_impact(spark, write_tables(game_events=game_events))
    ) == [
        ("a", 2, 2, 48, 11, 37),
        ("b", 1, 0, -8, -4, -4),
        ("d", 0, 1, 0, 0, 0),
    ]


def test_misnamed_event_losses(spark, write_tables):
    game_events = [
        claim_event("a", 10),
        draw_event("a", 2),
        event("a", f" {CLAIM.upper()}", direct(30)),
        claim_event("b", 1),
    ]
    game_events += [
        event("c", UNLOCK.lower(), direct(5)),
        event("b", f"{CLAIM}s", direct(5)),
    ]
    result_df = quality.misnamed_event_losses(
        spark, write_tables(game_events=game_events)
    )
    assert rows(result_df) == [("a", 1, 11, 44, 33), ("c", 1, 0, 5, 5)]


def test_source_id_reconciliation(spark, write_tables):
    folder = write_tables(
        game_events=[event("AB", None, None, at=None)] * 2
        + [claim_event("ab", 1), claim_event(None, 1)],
        player_accounts=make_eligible_accounts("ab", "0Ab", "7"),
        deny_list=[(" AB ",), ("007",), ("70",), (" ",)],
    )
    assert rows(quality.source_id_reconciliation(spark, folder)) == [
        ("007", 0, True, "7"),
        ("70", 0, True, None),
        ("AB", 2, True, "0Ab"),
    ]


def test_lucky_draw_outliers_require_twenty_items_after_deduplication(
    spark, write_tables
):
    game_events = [draw_event("lucky", *[2] * 11, *[0] * 9)] * 2 + [
        draw_event("few", *[2] * 19)
    ] * 2
    folder = write_tables(
        game_events=[*game_events, draw_event("plain", *[1] * 261)],
        deny_list=[("lucky",)],
    )
    z_score = pytest.approx((11 - 2) / math.sqrt(2 * 0.9))
    assert rows(abuse.lucky_draw_outliers(spark, folder)) == [
        ("lucky", 20, 11, 2, z_score, True)
    ]


def test_reward_outliers_exceed_ten_times_lower_median(spark, write_tables):
    def make_reward_event(challenge_id, amount):
        payload = {"input": {"challengeId": challenge_id}, **json.loads(direct(amount))}
        return event("a", UNLOCK, json.dumps(payload), at=END + DAY)

    outlier = make_reward_event(" 7 ", 31)
    game_events = [
        make_reward_event(7, amount) for amount in (-5, 0, 1, 2, 3, 9, 30)
    ] + [outlier] * 3
    folder = write_tables(
        game_events=[
            *game_events,
            make_reward_event(8, 900),
            make_reward_event("x", 900),
        ]
    )
    assert rows(abuse.reward_amount_outliers(spark, folder)) == [
        (outlier[0], "a", 7, 31, 3)
    ]


def test_signup_cohort_retention(spark, write_tables):
    monday = utc_datetime(2025, 9, 1)
    visits = [("a", START - 6 * DAY), ("a", END), ("b", END + 6 * DAY), ("idle", END)]
    visits += [("b", START - 6 * DAY - TICK)]
    signups = {
        "a": monday,
        "b": monday + 7 * DAY - TICK,
        "idle": monday - TICK,
        "c": None,
    }
    folder = write_tables(
        game_events=[claim_event(user, 1) for user in ("a", "b", "c", "ghost")]
        + [event(user, None, None, at=ts) for user, ts in visits],
        player_accounts=[(user, None, ts) for user, ts in signups.items()],
    )
    assert rows(engagement.signup_cohort_retention(spark, folder)) == [
        (None, 1, 1, 1, 0, 0),
        (date(2025, 8, 25), 1, 0, 0, 0, None),
        (date(2025, 9, 1), 2, 2, 1, 1, 0.5),
    ]


def test_late_event_updates_its_event_time_window(spark, write_tables):
    game_events = [claim_event("a", 5)] * 2 + [
        claim_event(None, 7),
        claim_event("a", "x"),
        claim_event("a", 9, at=None),
    ]
    game_events += [
        draw_event("a", 2, at=MID_CONTEST + HOUR),
        claim_event("a", 1, at=MID_CONTEST + HOUR - TICK, received=END),
    ]
    assert rows(
        stream_hourly_activity(spark, write_tables(game_events=game_events))
    ) == [
        (MID_CONTEST, CLAIM, 5, 1, 11, 0),
        (MID_CONTEST + HOUR, DRAW, 1, 0, 0, 1),
    ]
