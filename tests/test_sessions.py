"""Tests for sessionization with synthetic duplicate and malformed events."""

from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST
from podium.operators.sessions import build_partial_sessions
from podium.plans.engagement import play_sessions
from tests.support import (
    MID_CONTEST,
    after_mid_contest,
    claim_event,
    draw_event,
    event,
    make_df,
    rows,
)

EVENTS_SCHEMA = "event_id bigint, user_id string, created_at timestamp, purple bigint"


def test_session_plan_has_two_shuffles_and_two_sorts(spark, write_tables, capsys):
    play_sessions(spark, write_tables(game_events=[claim_event("a", 1)])).explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(operator) for operator in ("FileScan", "Exchange", "Sort [")
    ] == [1, 2, 2]


def test_sessions_drop_duplicates_and_events_with_null_user_or_timestamp(
    spark, write_tables
):
    within_gap = after_mid_contest(minutes=30)
    after_gap = after_mid_contest(hours=2)
    events = [
        claim_event("a", 3),
        claim_event("a", 3),
        draw_event("a", MAIN_CONTEST.bonus_rarity, at=within_gap),
    ]
    events += [claim_event("a", "x", at=after_gap), event("", None, None)]
    events += [claim_event(None, 1), claim_event("a", 1, at=None)]
    assert rows(play_sessions(spark, write_tables(game_events=events * 3))) == [
        ("", 1, MID_CONTEST, MID_CONTEST, 1, 0, 0),
        ("a", 1, MID_CONTEST, within_gap, 3, 6, 1),
        ("a", 2, after_gap, after_gap, 1, 0, 0),
    ]
    assert rows(play_sessions(spark, write_tables())) == []


def test_deduplication_compares_all_columns(spark):
    records = [
        (event_id, user_id, created_at, purple)
        for event_id in (1, 2, None)
        for user_id in ("a", None)
        for created_at in (
            MID_CONTEST,
            after_mid_contest(minutes=1),
            after_mid_contest(hours=1),
            None,
        )
        for purple in (4, -1, None)
    ]
    events_df = make_df(spark, EVENTS_SCHEMA, records + records[::2])
    actual_df = build_partial_sessions(events_df, ["purple"], distinct=True)
    expected_df = build_partial_sessions(events_df.distinct(), ["purple"])
    assert (actual_df.dtypes, rows(actual_df)) == (
        expected_df.dtypes,
        rows(expected_df),
    )


def test_skewed_user_is_preaggregated_across_partitions(spark, many_tasks):
    events_df = make_df(
        spark,
        EVENTS_SCHEMA,
        [(n, "a", after_mid_contest(minutes=n), 1) for n in range(6_000)],
    )
    partition_counts_df = (
        build_partial_sessions(events_df, distinct=True)
        .groupBy(F.spark_partition_id())
        .sum("events")
    )
    assert (
        max(event_count for _, event_count in partition_counts_df.collect()) < 6_000 / 4
    )
