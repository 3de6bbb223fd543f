"""Estimates match the exact results within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations
from pathlib import Path

import pytest

from podium.contest import MAIN_CONTEST
from podium.plans import estimates
from podium.sources.store import StoredTable
from tests.support import make_eligible_accounts, claim_event, rows

START = MAIN_CONTEST.starts_at
CONTEST_DAYS = {1: range(0, 4), 2: range(2, 6), 3: range(5, 6), 4: range(50, 51)}


@pytest.fixture(scope="module")
def plays():
    """Return (player, contest day, amount) rows, with enough players to make sketches approximate."""
    rng = random.Random(9)
    users = [str(rng.randrange(60_000)) for _ in range(70_000)]
    users += ["flood"] * 20_000 + [
        f"busy{n}" for n in range(20) for _ in range(300 + 15 * n)
    ]
    return [
        (user, rng.randrange(6), max(0, rng.randrange(-900, 900))) for user in users
    ]


@pytest.fixture
def folder(write_tables, plays):
    def day_start(day):
        return START + timedelta(days=day)

    contests = [
        (
            contest_id,
            "",
            day_start(days.start),
            day_start(days.stop),
            START,
            Decimal(0),
            2,
            1,
            1,
        )
        for contest_id, days in CONTEST_DAYS.items()
    ]
    events = [
        claim_event(user, amount, at=day_start(day)) for user, day, amount in plays
    ]
    events += [claim_event(None, 1), claim_event("a", 1, at=None)]
    return write_tables(game_events=events, contests=contests)


def expected_scores_for_days(plays, days):
    scores = Counter()
    for user, day, amount in plays:
        if day in days:
            scores[user] += amount
    return scores


def test_active_players(spark, folder, plays, tmp_path):
    actual = rows(estimates.approx_active_players(spark, folder, str(tmp_path)))
    assert len(actual) == 6
    for day, (_, event_count, daily_players, weekly_players) in enumerate(actual):
        assert event_count == sum(play[1] == day for play in plays)
        assert daily_players == pytest.approx(
            len(expected_scores_for_days(plays, [day])), rel=0.05
        )
        assert weekly_players == pytest.approx(
            len(expected_scores_for_days(plays, range(day + 1))), rel=0.05
        )
    sketches_df = StoredTable(spark, tmp_path).read()
    two_day_estimate = estimates.estimate_distinct_players(
        sketches_df, actual[1][0], actual[2][0]
    )
    assert two_day_estimate == pytest.approx(
        len(expected_scores_for_days(plays, [1, 2])), rel=0.05
    )


def test_score_quantiles(spark, folder, plays):
    actual = rows(estimates.approx_score_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (c, q) for c in (1, 2, 3) for q in estimates.QUANTILES
    ]
    for contest_id, quantile, player_count, score in actual:
        scores = sorted(
            expected_scores_for_days(plays, CONTEST_DAYS[contest_id]).values()
        )
        min_rank = bisect_left(scores, score) + 1
        max_rank = bisect_right(scores, score)
        tolerance = 0.002 * player_count + 1
        assert player_count == len(scores) and min_rank <= max_rank
        assert min_rank - tolerance <= quantile * player_count <= max_rank + tolerance


def test_player_percentiles(spark, folder, plays):
    scores = sorted(expected_scores_for_days(plays, range(6)).values())
    actual = rows(estimates.approx_player_percentile(spark, folder).drop("user_id"))
    assert [score for score, _ in actual] == scores
    assert len(set(actual)) == len(set(scores))
    assert [percentile for _, percentile in actual] == sorted(
        percentile for _, percentile in actual
    )
    assert (
        max(
            abs(percentile - bisect_left(scores, s) / len(scores))
            for s, percentile in set(actual)
        )
        <= 0.01
    )


def test_heavy_players(spark, folder, plays):
    exact_counts = Counter((day, user) for user, day, _ in plays)
    daily_totals = Counter(day for _, day, _ in plays)
    reported = set()
    for date, user, event_count, day_total in rows(
        estimates.approx_heavy_players(spark, folder)
    ):
        day = (date - START.date()).days
        reported.add((day, user))
        assert day_total == daily_totals[day]
        assert exact_counts[day, user] >= 0.004 * day_total
        assert abs(event_count - exact_counts[day, user]) <= 0.001 * day_total
    assert reported >= {
        key
        for key, event_count in exact_counts.items()
        if event_count >= 0.005 * daily_totals[key[0]]
    }


def test_contest_overlap(spark, folder, plays):
    actual = rows(estimates.approx_contest_overlap(spark, folder))
    assert [row[:2] for row in actual] == list(combinations(CONTEST_DAYS, 2))
    for contest_a, contest_b, union_size, intersection_size in actual:
        a, b = (
            expected_scores_for_days(plays, CONTEST_DAYS[contest_id]).keys()
            for contest_id in (contest_a, contest_b)
        )
        assert union_size == pytest.approx(len(a | b), rel=0.05)
        assert intersection_size == pytest.approx(
            len(a & b), abs=0.05 * len(a | b) if b else 0
        )


@pytest.mark.parametrize("denied", [0, 7, 6000])
def test_deny_screen_is_compact_and_has_no_false_negatives(
    spark, write_tables, tmp_path, denied
):
    users = [f"{i:07}" for i in range(20_000)]
    folder = write_tables(
        player_accounts=make_eligible_accounts(*users),
        deny_list=[(f" {user}",) for user in users[:denied]],
    )
    screened_df = estimates.approx_deny_screen(spark, folder, str(tmp_path))
    confusion_matrix = Counter(rows(screened_df.select("denied", "flagged")))
    assert confusion_matrix[True, True] == denied and confusion_matrix.total() == len(
        users
    )
    assert confusion_matrix[False, True] <= (
        0.01 * (len(users) - denied) if denied else 0
    )
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("part-*"))
        <= 4 * denied + 1024
    )


def test_audit_sample_is_uniform_and_deterministic(spark, write_tables):
    busy_day_events = [claim_event("a", 1, at=START) for _ in range(1000)]
    quiet_day_events = [
        claim_event("b", 1, at=START + timedelta(days=1)) for _ in range(3)
    ]
    events = [
        *busy_day_events,
        *quiet_day_events,
        *[busy_day_events[0]] * 500,
        claim_event("a", "x", at=START),
    ]
    sample = rows(estimates.audit_event_sample(spark, write_tables(game_events=events)))
    reversed_folder = write_tables(game_events=events[::-1])
    assert sample == rows(estimates.audit_event_sample(spark, reversed_folder))

    strata = defaultdict(set)
    for event_id, day, *_, stratum_size in sample:
        strata[day, stratum_size].add(event_id)
    assert {key: len(ids) for key, ids in strata.items()} == {(1, 1000): 200, (2, 3): 3}
    assert (
        60
        <= sum(event_id < busy_day_events[500][0] for event_id in strata[1, 1000])
        <= 140
    )


def test_percentiles_distinguish_large_scores(spark, write_tables):
    folder = write_tables(
        game_events=[claim_event(f"{n:02}", 2**62 + n) for n in range(50)]
    )
    percentiles = [
        row[-1] for row in rows(estimates.approx_player_percentile(spark, folder))
    ]
    assert percentiles == pytest.approx([n / 50 for n in range(50)], abs=0.005)
    assert rows(estimates.approx_player_percentile(spark, write_tables())) == []
