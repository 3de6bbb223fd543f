"""Tests for distributed ordering operators against plain Python. One hot key has half the rows."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from podium.operators import joins, ranking
from podium.operators.bursts import compute_peak_counts
from podium.operators.ordered import (
    exact_quantiles,
    keep_last_per_key,
    with_row_number,
    with_running_totals,
)
from podium.operators.sessions import merge_sessions, build_partial_sessions
from podium.plans import standings
from tests.support import (
    make_eligible_accounts,
    after_mid_contest,
    claim_event,
    make_df,
    rows,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = "key string, step int, amount bigint"


@pytest.fixture
def skewed():
    rng = random.Random(1)
    keys = ["hot"] * 8 + [None] * 3 + list("abxyz")
    return [
        (rng.choice(keys), n, rng.choice([None, *range(-5, 9)])) for n in range(900)
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, skewed):
    numbered_df = with_row_number(
        make_df(spark, SCHEMA, skewed), [F.desc("step")], total="rows"
    )
    expected = [(step, 900 - step, 900) for step in range(900)]
    assert rows(numbered_df.select("step", "position", "rows")) == expected


def test_running_totals_and_lag_values_span_partitions(spark, skewed):
    totals = Counter()
    previous_amounts = {}
    expected = []
    for key, step, amount in skewed:
        totals[key] += amount or 0
        expected.append((step, totals[key], previous_amounts.get(key)))
        previous_amounts[key] = amount
    totals_df = with_running_totals(
        make_df(spark, SCHEMA, skewed),
        ["key"],
        ["step"],
        {"total": "amount"},
        {"before": "amount"},
    )
    assert rows(totals_df.select("step", "total", "before")) == expected


def test_ordering_operators_handle_empty_input(spark):
    empty_df = make_df(spark, SCHEMA, [])
    assert rows(with_row_number(empty_df, ["step"])) == []
    assert (
        rows(with_running_totals(empty_df, ["key"], ["step"], {"total": "amount"}))
        == []
    )


def test_exact_quantiles(spark):
    rng = random.Random(2)
    groups = {
        "narrow": [10**15 + rng.randrange(500) for _ in range(701)],
        "wide": [rng.randrange(-(10**9), 10**9) for _ in range(200)],
        "tied": [0] * 99 + [5],
        "single": [-3],
    }
    df = make_df(
        spark, "key string, value bigint", [(k, v) for k in groups for v in groups[k]]
    )
    quantiles = {"half": Fraction(1, 2), "most": Fraction(99, 100), "all": Fraction(1)}
    assert rows(exact_quantiles(df, ["key"], "value", quantiles)) == sorted(
        (
            key,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in groups.items()
    )


@pytest.mark.parametrize("one_task_rows", [ranking.ONE_TASK_ROWS, 1])
def test_top_n_per_group(spark, skewed, monkeypatch, one_task_rows):
    monkeypatch.setattr(ranking, "ONE_TASK_ROWS", one_task_rows)
    counts, expected = Counter(), []
    for key, step, _ in skewed:
        counts[key] += 1
        if counts[key] <= 200:
            expected.append((step, counts[key]))
    top_df = ranking.top_n(
        make_df(spark, SCHEMA, skewed), ["step"], 200, "place", ["key"]
    )
    assert rows(top_df.select("step", "place")) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, skewed, configure, monkeypatch, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    skewed_df = make_df(spark, SCHEMA, skewed)
    lookup_df = make_df(
        spark, "key string, label int", [("hot", 1), ("a", 2), (None, 3)]
    )
    joined_df = joins.SaltedRows(skewed_df, "key").join(lookup_df, how)
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", how))
    key_partition_counts = Counter(
        rows(joined_df.select("key", F.spark_partition_id()))
    )
    assert max(key_partition_counts.values()) < 250


def test_keep_last_per_key_preserves_entire_row(spark, skewed):
    latest_df = keep_last_per_key(make_df(spark, SCHEMA, skewed), ["key"], ["step"])
    assert set(rows(latest_df)) == set({row[0]: row for row in skewed}.values())


def test_peak_counts_exclude_window_end(spark):
    rng = random.Random(3)
    offsets = {"a": rng.choices(range(400), k=300), "b": rng.choices(range(400), k=9)}
    offsets["edge"] = [30, 90, 150]
    expected = []
    for user, times in offsets.items():
        counts = {
            start: sum(start <= t < start + 60 for t in times)
            for start in sorted(times)
        }
        peak_start = max(counts, key=counts.get)
        expected.append(
            (
                user,
                counts[peak_start],
                after_mid_contest(seconds=peak_start),
                len(times),
            )
        )
    timestamp_counts = [
        (u, after_mid_contest(seconds=t), n)
        for u in offsets
        for t, n in Counter(offsets[u]).items()
    ]
    df = make_df(
        spark, "user_id string, created_at timestamp, count bigint", timestamp_counts
    )
    assert rows(compute_peak_counts(df, timedelta(seconds=60))) == expected


def test_gap_equal_to_timeout_continues_session(spark):
    times = [after_mid_contest(minutes=m) for m in (0, 30, 60)] + [
        after_mid_contest(minutes=90, microseconds=1)
    ]
    events_df = make_df(
        spark, "user_id string, created_at timestamp", [("a", ts) for ts in times]
    )
    assert rows(merge_sessions(build_partial_sessions(events_df))) == [
        ("a", 1, times[0], times[2], 3),
        ("a", 2, times[3], times[3], 1),
    ]


def test_scores_at_positions_with_ties_and_decreasing_scores(spark):
    rng, score_intervals = random.Random(4), []
    for _ in range(120):
        starts = sorted(rng.sample(range(2, 13), 3))
        for start, next_start in zip(starts, [*starts[1:], 13]):
            score_intervals.append(
                (rng.choice([0, rng.randrange(-50, 2000)]), start, next_start - 1)
            )
    positions = {"top": 1, "tenth": 10, "deep": 90}
    expected = []
    for period in range(2, 13):
        scores = sorted(
            (s for s, start, end in score_intervals if start <= period <= end),
            reverse=True,
        )
        position_scores = (
            scores[position - 1] if position <= len(scores) else None
            for position in positions.values()
        )
        expected.append((period, len(scores), *position_scores))
    df = make_df(
        spark, "score bigint, first_period int, last_period int", score_intervals
    )
    assert rows(standings.compute_scores_at_positions(df, positions)) == expected


def test_standings_with_tie_spanning_multiple_blocks(spark, write_tables, monkeypatch):
    monkeypatch.setattr(standings, "_TIE_BLOCK", 2)
    scores = dict(zip("abcdefgh", [9, 5, 5, 5, 5, 5, 5, -1]))
    folder = write_tables(
        game_events=[claim_event(*entry) for entry in scores.items()],
        player_accounts=make_eligible_accounts(*scores),
    )
    standings_df = standings.full_standings(spark, folder).select(
        "position", "gap_to_next", "share_below"
    )
    tied_rows = [(position, 0, 1 / 8) for position in range(3, 8)]
    assert rows(standings_df) == [
        (1, None, 7 / 8),
        (2, 4, 1 / 8),
        *tied_rows,
        (8, 6, 0),
    ]


def test_detects_all_hot_keys_with_many_shuffle_partitions(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 1000)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    df = spark.range(20 * 700).selectExpr("id % 700 AS key")
    assert len(joins.SaltedRows(df, "key")._find_hot_keys()) == 700
