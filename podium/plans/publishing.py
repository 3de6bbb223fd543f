"""Publishing jobs. Each returns a result read back from the files it wrote.

If ``output_dir`` is omitted, a job writes to a new directory in the cluster's shared storage.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest, utc_datetime
from podium.functions.numbers import coalesce_zero
from podium.functions.times import EPOCH
from podium.operators.columns import union_batches
from podium.operators.contests import join_events_to_contests
from podium.operators.eligibility import filter_allowed_players
from podium.operators.metrics import PURPLE
from podium.operators.prizes import assign_prizes
from podium.operators.ranking import project_board, top_n_by_name
from podium.operators.scoring import SCORE_TYPE
from podium.plans.leaderboard import PAYOUT_COLUMNS, get_contenders
from podium.plans.publisher import (
    Outputs,
    checked_scores,
    export_scores,
    fault_totals,
    publish_board,
    publish_leaderboard,
    scores_of,
    tally_players,
)
from podium.sources.csv_files import (
    check_prize_file,
    read_board,
    read_denylist,
    read_players,
    read_prize_schedule,
    write_csv,
    write_players,
)
from podium.sources.scratch import pin, stage, unique_scratch_path
from podium.sources.tables import Tables

log = logging.getLogger(__name__)

# Custom scoring query: each legendary adds a flat 50 points instead of a percentage bonus.
FLAT_BONUS_SCORING = """
SELECT user_id AS userId,
       CAST(sum(purple) + 50 * sum(legendaries) AS DECIMAL(38, 2)) AS score,
       CAST(sum(purple) AS DECIMAL(29, 0)) AS purple,
       sum(legendaries) AS legendaries,
       count(*) AS events
FROM event_metrics
WHERE counted AND created_at >= :starts_at AND created_at < :ends_at
GROUP BY user_id
"""

# Custom eligibility query: every account created before the contest started is eligible.
OPEN_ELIGIBILITY = """
SELECT user_id AS userId, accounts.username
FROM ids JOIN accounts USING (user_id)
WHERE accounts.created_at < :starts_at
"""


class RunInterruptedError(RuntimeError):
    """Raised when a run is interrupted after exporting scores but before publishing the board."""


def raw_score_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
    strict: bool = False,
) -> DataFrame:
    """Export every player's score as CSV, regardless of eligibility."""
    outputs = Outputs.under(output_dir or unique_scratch_path(spark, "score-export"))
    scores, _ = checked_scores(
        Tables(spark, data_dir, verify=True).events, contest, strict
    )
    export_scores(scores, outputs.scores_path)
    return outputs.read_scores(spark)


def leaderboard_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
    strict: bool = False,
    deny_csv: str | None = None,
) -> DataFrame:
    """Export the scores and publish the leaderboard.

    The deny list is read from the CSV file ``deny_csv``. If omitted, the deny list table is first
    written to a scratch CSV file.
    """
    tables = Tables(spark, data_dir, verify=True)
    events, accounts = tables.events, tables.accounts
    if deny_csv is None:
        deny_csv = f"{unique_scratch_path(spark, 'deny-list')}/ids"
        write_csv(tables.deny_list, deny_csv)
    outputs = Outputs.under(output_dir or unique_scratch_path(spark, "leaderboard"))
    publish_leaderboard(
        events, accounts, read_denylist(spark, deny_csv), outputs, contest, strict
    )
    return outputs.read_board(spark)


def full_board_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
) -> DataFrame:
    """Export all contenders in the board schema, with no row limit. Names round-trip unchanged."""
    path = output_dir or unique_scratch_path(spark, "full-board")
    write_players(project_board(get_contenders(Tables(spark, data_dir), contest)), path)
    return read_players(spark, path)


def leaderboard_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
    first_run_at: datetime = utc_datetime(2025, 9, 27),
) -> DataFrame:
    """Simulate a failed refresh and return the published board before and after the retry.

    The first run publishes events received before ``first_run_at``. The refresh is interrupted
    after exporting its scores (stage ``stopped``) and then rerun (stage ``resumed``).
    """
    tables = Tables(spark, data_dir, verify=True)
    events = tables.events
    accounts = tables.accounts
    deny_list = tables.deny_list
    outputs = Outputs.under(output_dir or unique_scratch_path(spark, "restart"))

    def interrupt_run(_scores: DataFrame) -> None:
        raise RunInterruptedError(
            "the scores are exported, but the board is not published"
        )

    def snapshot_board(stage_name: str) -> DataFrame:
        return pin(
            outputs.read_board(spark).select(F.lit(stage_name).alias("stage"), "*")
        )

    initial_events = events.filter(F.col("received_at") < first_run_at)
    publish_leaderboard(initial_events, accounts, deny_list, outputs, contest)
    try:
        publish_leaderboard(
            events, accounts, deny_list, outputs, contest, approve=interrupt_run
        )
    except RunInterruptedError as exc:
        log.warning("the refresh failed: %s", exc)
    stopped_board = snapshot_board("stopped")
    publish_leaderboard(events, accounts, deny_list, outputs, contest)
    return stopped_board.unionByName(snapshot_board("resumed"))


def compute_payouts_from_files(
    spark: SparkSession,
    board_path: str,
    prize_path: str,
    token_column: str = "tokens",
    contest: Contest = MAIN_CONTEST,
) -> DataFrame:
    """Rank a published board and assign prizes from a prize file, as the public page does.

    ``token_column`` is the case-insensitive header of the prize amount column. If the prize file is
    ``missing``, or ``rejected`` because it lacks a column, payouts are 0 and the status is reported
    in ``schedule_status`` and logged as a warning. Raises if the board is missing or has no header.
    """
    board = read_board(spark, board_path).withColumn(
        "place", F.struct("path", "record_no")
    )
    ranked = top_n_by_name(board, contest.board_size, last_resort="place")
    status = check_prize_file(spark, prize_path, token_column)
    schedule = read_prize_schedule(spark, prize_path, token_column).filter(
        F.lit(status == "ok")
    )
    metric_types = {"score": SCORE_TYPE, "purple": PURPLE, "legendaries": "bigint"}
    payouts = assign_prizes(ranked, schedule, contest.last_paid_rank).withColumns(
        {
            name: coalesce_zero(F.col(name).try_cast(dtype))
            for name, dtype in metric_types.items()
        }
    )
    return payouts.select(F.lit(status).alias("schedule_status"), *PAYOUT_COLUMNS)


def published_file_payouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
    first_run_at: datetime = utc_datetime(2025, 9, 27),
    token_columns: Sequence[str] = ("coins", "tokens"),
) -> DataFrame:
    """Publish and refresh the board, then compute payouts from the files alone, as the page does.

    The prize table is written with its amounts in a ``COINS`` column and read back once per entry
    in ``token_columns``, which shows the payouts a misconfigured column name would produce.
    """
    tables = Tables(spark, data_dir, verify=True)
    base_dir = output_dir or unique_scratch_path(spark, "hand-over")
    outputs = Outputs.under(base_dir)
    prize_path = f"{base_dir}/prizes"
    for events in (replace(tables, received_before=first_run_at).events, tables.events):
        publish_leaderboard(events, tables.accounts, tables.deny_list, outputs, contest)
    prize_lines = tables.prize_lines.orderBy("line_no").drop("line_no")
    write_csv(prize_lines.toDF("Rank", "COINS", "USD"), prize_path)

    def compute_payouts(column: str) -> DataFrame:
        payouts = compute_payouts_from_files(
            spark, outputs.board_path, prize_path, column, contest
        )
        return payouts.select(F.lit(column).alias("token_column"), "*")

    return union_batches([compute_payouts(column) for column in token_columns])


def custom_score_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
    query: str = FLAT_BONUS_SCORING,
) -> DataFrame:
    """Publish a board whose scores come from a SQL query; all other rules are unchanged."""
    tables = Tables(spark, data_dir, verify=True)
    outputs = Outputs.under(output_dir or unique_scratch_path(spark, "custom-scores"))
    sources = tables.events, tables.accounts, tables.deny_list
    publish_leaderboard(*sources, outputs, contest, scoring_query=query)
    return outputs.read_numbered_board(spark, contest.board_size)


def custom_eligibility_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
    query: str = OPEN_ELIGIBILITY,
) -> DataFrame:
    """Publish a board whose eligible players and names come from a SQL query."""
    tables = Tables(spark, data_dir, verify=True)
    outputs = Outputs.under(
        output_dir or unique_scratch_path(spark, "custom-eligibility")
    )
    sources = tables.events, tables.accounts, tables.deny_list
    publish_leaderboard(*sources, outputs, contest, eligibility_query=query)
    return outputs.read_numbered_board(spark, contest.board_size)


def strict_contest_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
    parallel_runs: int = 4,
) -> DataFrame:
    """Publish each row of ``contests`` to its own directory, unless its window has invalid events.

    Returns each contest's status. A failed contest writes nothing and does not affect the others.
    The event log is scanned once for all contests; ``contest`` supplies their shared rules.
    """
    tables = Tables(spark, data_dir, verify=True)
    contests = tables.contests
    accounts = tables.accounts
    deny_list = tables.deny_list
    output_dir = output_dir or unique_scratch_path(spark, "strict-runs")
    metrics = join_events_to_contests(tables.events, contests, contest)
    player_totals = stage(
        tally_players(metrics, ["contest_id"]), partition_by="contest_id"
    )
    faults = player_totals.groupBy("contest_id").agg(*fault_totals())
    runs = (
        contests.join(faults, "contest_id", "left")
        .fillna({"faulty_events": 0})
        .withColumn("signup_before", F.unix_micros("signup_before"))
    )

    def publish_contest(run: Row) -> tuple:
        fault_summary = (run.faulty_events, run.first_faulty_event)
        if run.faulty_events or run.board_size < 0:
            return (run.contest_id, "failed", *fault_summary, None, None)
        signup_cutoff = EPOCH + timedelta(microseconds=run.signup_before)
        rules = replace(contest, signup_before=signup_cutoff, bonus_rate=run.bonus_rate)
        scores = scores_of(
            player_totals.filter(F.col("contest_id") == run.contest_id), rules
        )
        outputs = Outputs.under(f"{output_dir}/contest-{run.contest_id}")
        export_scores(scores, outputs.scores_path)
        contenders = filter_allowed_players(scores, accounts, deny_list, rules)
        publish_board(contenders, outputs.board_path, run.board_size)
        row_counts = (
            outputs.read_scores(spark).count(),
            outputs.read_board(spark).count(),
        )
        return (
            run.contest_id,
            "published" if row_counts[0] else "empty",
            *fault_summary,
            *row_counts,
        )

    with ThreadPoolExecutor(parallel_runs) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(publish_contest), run)
            for run in runs.toLocalIterator()
        ]
    return spark.createDataFrame(
        [future.result() for future in futures],
        "contest_id bigint, status string, faulty_events bigint, first_faulty_event bigint,"
        " raw_rows bigint, board_rows bigint",
    )
