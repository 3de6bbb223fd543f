"""Read and validate the files published by side contests, one folder per site."""

from __future__ import annotations

import logging
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.delimited import QUOTES_ANYWHERE
from podium.functions.numbers import clean_number, decimal_or_zero, coalesce_zero
from podium.operators import site_files
from podium.operators.joins import SaltedRows
from podium.operators.prizes import prize_sum_exprs
from podium.operators.ranking import METRICS
from podium.operators.site_files import BOARD_HEADERS, PRIZE_HEADERS, filter_by_kind
from podium.sources.csv_files import write_csv
from podium.sources.exports import read_export
from podium.sources.scratch import pin, unique_scratch_path
from podium.sources.tables import SNAPSHOT_TIME, Tables

log = logging.getLogger(__name__)


def read_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse board, probe and prize files into one row per cell, with the detected delimiter."""
    files = filter_by_kind(
        Tables(spark, data_dir).site_files, "board", "probe", "prizes"
    )
    return site_files.parse_delimited_cells(files, "file_id")


def read_board_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every published leaderboard file into typed rows.

    Boards without a header are reported in the ``unusable_boards`` CSV export.
    """
    boards = filter_by_kind(Tables(spark, data_dir).site_files, "board")
    _report_unusable_boards(boards, output_dir)
    return site_files.board_rows(boards, "site_id")


def read_prize_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each site's prize schedule into one typed row per rank."""
    return site_files.parse_prize_rows(
        filter_by_kind(Tables(spark, data_dir).site_files, "prizes"), "site_id"
    )


def read_deny_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each site's deny list into distinct, trimmed user IDs."""
    return site_files.parse_deny_ids(
        filter_by_kind(Tables(spark, data_dir).site_files, "deny"), "site_id"
    )


def site_payout_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
) -> DataFrame:
    """Compute the ranks and prizes displayed on each site's page.

    Sites with a missing or empty board are reported in the ``unusable_boards`` CSV export.
    """
    files = Tables(spark, data_dir).site_files
    _report_unusable_boards(files, output_dir)
    return site_files.site_payouts(files, contest)


def unusable_site_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites whose page cannot load because the board file is missing or empty."""
    return site_files.get_board_statuses(Tables(spark, data_dir).site_files).filter(
        "board != 'ok'"
    )


def site_summary(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Compute each site's footer totals: player count, prize pool and amount paid out.

    Ranks are consecutive from 1, so the record count determines which prizes are awarded without
    sorting any board. ``qualifying`` is null when the board is missing or has no header.
    """
    files = Tables(spark, data_dir).site_files
    record_count = (
        F.array_size(QUOTES_ANYWHERE.records(site_files.clean_file_text())) - 1
    )
    sites = files.groupBy("site_id").agg(
        F.max(F.when(F.col("file_kind") == "board", record_count))
        .cast("bigint")
        .alias("qualifying")
    )
    qualifying = F.col("qualifying")
    board_size = contest.board_size
    sites = sites.withColumn(
        "qualifying", F.when(qualifying > board_size, board_size).otherwise(qualifying)
    )

    prize_pool = read_prize_files(spark, data_dir).filter(
        F.col("rank") <= contest.last_paid_rank
    )
    is_awarded = F.col("rank") <= qualifying
    return (
        sites.join(prize_pool, "site_id", "left")
        .groupBy("site_id", "qualifying")
        .agg(
            F.count_if(is_awarded & (F.col("tokens") > 0)).alias("paid_players"),
            *prize_sum_exprs("paid_", only=is_awarded),
            *prize_sum_exprs("pool_"),
        )
    )


def site_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each site's last update time: from its probe file, else its board, else ``as_of``."""
    return site_files.compute_site_freshness(Tables(spark, data_dir).site_files, as_of)


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each board and prize file for missing columns, extra columns and ragged records.

    A board with a missing column is marked ``defaulted``, since the page fills in a default; a
    prize file with a missing column is marked ``rejected``.
    """
    files = filter_by_kind(Tables(spark, data_dir).site_files, "board", "prizes")
    is_board = F.col("file_kind") == "board"

    def flag_missing(headers: tuple[str, ...]) -> Column:
        return F.array(
            *(F.when(site_files.header_index(name).isNull(), name) for name in headers)
        )

    files_with_header = site_files.with_header(files).withColumn(
        "width", F.array_size("header")
    )
    record_counts = (
        site_files.split_records(files_with_header, "file_id")
        .groupBy("file_id")
        .agg(
            F.expr("count(*) - 1 AS records"),
            F.expr("count_if(size(cells) != width) AS ragged"),
        )
    )
    expected = F.when(is_board, flag_missing(BOARD_HEADERS)).otherwise(
        flag_missing(PRIZE_HEADERS)
    )
    missing = F.array_compact("expected")
    status = (
        F.when(F.col("width").isNull(), "empty")
        .when(F.array_size(missing) == 0, "ok")
        .when(is_board, "defaulted")
        .otherwise("rejected")
    )
    matched_count = F.array_size("expected") - F.array_size(missing)
    header_checks = files_with_header.withColumn("expected", expected).select(
        "file_id",
        status.alias("status"),
        F.array_join(missing, ",").alias("missing"),
        coalesce_zero(F.col("width") - matched_count).alias("extra_columns"),
    )
    return header_checks.join(record_counts, "file_id", "left").fillna(
        0, ["records", "ragged"]
    )


def metric_cell_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the page and the job parse each metric cell; only the page ignores commas."""
    boards = filter_by_kind(Tables(spark, data_dir).site_files, "board")
    cells = site_files.parse_board_cells(boards, "site_id").unpivot(
        ["site_id", "record_no"], list(METRICS), "metric", "cell"
    )
    parsed = cells.withColumns(
        {
            "page_value": clean_number(F.col("cell")),
            "job_value": decimal_or_zero(F.col("cell")),
        }
    )
    return parsed.withColumn("differs", F.col("page_value") != F.col("job_value"))


def board_file_audit(
    spark: SparkSession,
    data_dir: str,
    contest: Contest = MAIN_CONTEST,
    tolerance: Decimal = Decimal("0.005"),
) -> DataFrame:
    """Validate the published boards and return one row per record and violated rule.

    The rules flag scores that do not match their metrics, records that outrank the previous
    record, and players who are duplicated, are on the site's deny list or have no account.
    """
    tables = Tables(spark, data_dir)
    rows = pin(
        site_files.board_rows(filter_by_kind(tables.site_files, "board"), "site_id")
    )
    metrics = F.struct(*METRICS)
    previous = rows.select(
        "site_id", F.expr("record_no + 1 AS record_no"), metrics.alias("before")
    )
    metric_violations = _find_rule_violations(
        rows.join(previous, ["site_id", "record_no"], "left"),
        wrong_score=_deviates_from_formula(contest.bonus_rate, tolerance),
        out_of_order=metrics > F.col("before"),
    )

    rows_with_id = rows.filter("user_id != ''")
    players = pin(
        rows_with_id.groupBy("site_id", "user_id").agg(
            F.min("record_no").alias("first_no")
        )
    )
    known_users = tables.accounts.select("user_id", F.lit(True).alias("known"))
    denied_users = read_deny_files(spark, data_dir).withColumn("listed", F.lit(True))
    player_flags = SaltedRows(players, "user_id").join(known_users, "left")
    player_flags = player_flags.join(denied_users, ["site_id", "user_id"], "left")
    player_violations = _find_rule_violations(
        SaltedRows(rows_with_id, "site_id", "user_id").join(player_flags),
        repeated_player=F.col("record_no") > F.col("first_no"),
        denied=F.col("listed"),
        no_account=F.col("known").isNull(),
    )
    return metric_violations.unionByName(player_violations)


def _find_rule_violations(records: DataFrame, **rules: Column) -> DataFrame:
    violated_rule = F.explode(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    violations = records.select(
        "site_id", "record_no", violated_rule.alias("problem"), "user_id"
    )
    return violations.filter("problem IS NOT NULL")


def _deviates_from_formula(rate: Decimal, tolerance: Decimal) -> Column:
    """Check if ``score`` differs from ``purple * (1 + rate * legendaries)`` beyond ``tolerance``.

    Spark rounds the product of two high-precision decimals to six decimal places, so the formula
    is scaled up until the product needs no more than six. Values that overflow when scaled are
    compared unscaled.
    """
    score, purple, legendaries = map(F.col, METRICS)

    def exceeds_tolerance(scale: int) -> Column:
        factor = F.try_add(
            F.try_multiply(legendaries, F.lit(rate * scale)), F.lit(scale)
        )
        error = F.try_subtract(
            F.try_multiply(score, F.lit(scale)), F.try_multiply(purple, factor)
        )
        return F.abs(error) > F.lit(tolerance * scale)

    return F.coalesce(exceeds_tolerance(10**8), exceeds_tolerance(1), F.lit(True))


def _report_unusable_boards(files: DataFrame, output_dir: str | None) -> None:
    spark = files.sparkSession
    path = f"{output_dir or unique_scratch_path(spark, 'sites')}/unusable_boards"
    write_csv(site_files.get_board_statuses(files).filter("board != 'ok'"), path)
    if unusable_count := read_export(spark, path).count():
        log.error(
            "%d sites have no usable board; they are listed in %s", unusable_count, path
        )
