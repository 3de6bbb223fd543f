"""Tests for the physical plan properties that let the jobs scale to large inputs."""

import io
from contextlib import redirect_stdout
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST
from podium.functions.delimited import SEPARATORS
from podium.functions.times import utc_date
from podium.operators.scoring import score_events
from podium.plans import events, leaderboard, quality, sites, standings, what_if
from podium.sources.tables import Tables
from tests.support import claim_event, data_dir, make_df, rows

# One payload parse shows up as three parser calls in the plan; two handle input over its limits.
SINGLE_PARSE_COUNT = 3


@pytest.fixture
def folder(configure):
    """Return a small dataset's path, with auto-broadcast disabled so it is planned as if large."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return data_dir("sf0.001")


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_scoring_uses_one_pruned_scan_one_parse_and_one_shuffle(spark, folder):
    scores_df = score_events(Tables(spark, folder).events)
    plan = get_query_plan(scores_df)
    assert [plan.count(node) for node in ("FileScan", "Exchange")] == [1, 1]
    assert plan.count("parseJson") == SINGLE_PARSE_COUNT
    assert "partial_sum" in plan and "received_at" not in plan
    plan_lines = get_query_plan(scores_df, "formatted").splitlines()
    [pushed_filters] = [line for line in plan_lines if "PushedFilters" in line]
    for predicate in (
        "GreaterThanOrEqual(created_at",
        "LessThan(created_at",
        "In(event_name",
    ):
        assert predicate in pushed_filters


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_payouts_shuffle_count_is_independent_of_scale(spark, folder, scale):
    plans = (
        get_query_plan(leaderboard.contest_payouts(spark, path))
        for path in (folder, data_dir(scale))
    )
    assert len({plan.count("Exchange") for plan in plans}) == 1


def test_prize_records_are_split_once_after_repartition(spark, folder):
    downstream, _, upstream = get_query_plan(
        sites.read_prize_files(spark, folder)
    ).partition("REPARTITION_BY")
    assert "split(record" not in upstream and downstream.count("split(record") == len(
        SEPARATORS
    )


def test_scoring_prunes_date_partitions(spark, tmp_path):
    boundary_event = claim_event("a", 5, at=MAIN_CONTEST.ends_at - timedelta(seconds=1))
    events_df = make_df(spark, "game_events", [boundary_event]).withColumn(
        "event_date", utc_date("created_at")
    )
    path = tmp_path / "game_events.parquet"
    events_df.write.parquet(str(path), partitionBy="event_date")
    # Add a deliberately corrupt file, so the query fails unless its partition is pruned.
    (path / "event_date=2025-09-30").mkdir()
    (path / "event_date=2025-09-30" / "part-0.parquet").write_text("not Parquet")
    assert rows(score_events(Tables(spark, str(tmp_path)).events)) == [("a", 5, 5, 0)]


def test_payouts_avoid_forced_broadcast_and_global_sort(spark, folder):
    plan = get_query_plan(leaderboard.contest_payouts(spark, folder))
    assert "TakeOrderedAndProject(limit=3000" in plan
    for unwanted in ("Broadcast", "rangepartitioning", "SinglePartition", "Python"):
        assert unwanted not in plan


@pytest.mark.parametrize(
    "job",
    [standings.daily_standings, what_if.bonus_rate_what_if, what_if.deny_list_impact],
)
def test_per_group_leaderboards_apply_limit_before_shuffle(spark, folder, job):
    plan = get_query_plan(job(spark, folder))
    assert "row_number(), 3000, Partial" in plan
    assert plan.count("parseJson") == SINGLE_PARSE_COUNT


def test_large_file_records_are_distributed_across_partitions(
    spark, write_tables, many_tasks
):
    folder = write_tables(site_files=[(1, 1, "board", None, "score" + "\n1" * 40_000)])
    partition_counts_df = (
        sites.read_board_files(spark, folder).groupBy(F.spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 40_000 / 3


def test_site_freshness_prunes_content_column(spark, folder):
    assert "content" not in get_query_plan(
        sites.site_freshness(spark, folder), "formatted"
    )


def test_extracting_additional_field_does_not_reparse_payload(spark, folder):
    plan = get_query_plan(events.draw_items(spark, folder).filter("banner IS NOT NULL"))
    assert (
        plan.count("parseJson") == SINGLE_PARSE_COUNT
        and "regexp_extract(payload" not in plan
    )


def test_event_lateness_does_not_rescan_after_computing_quantiles(spark, folder):
    assert "FileScan" not in get_query_plan(quality.event_lateness(spark, folder))
