"""Parse DataFrames of whole text files: leaderboards, prize schedules and deny lists.

Each input row is one file, with its text in ``content``. Files are split into records in the scan
task. The records are then repartitioned in blocks, so that the expensive work on a very large file
(splitting cells and parsing numbers) is spread across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.delimited import (
    QUOTES_ANYWHERE,
    QUOTES_AT_START,
    column_indexes,
    detect_separator,
)
from podium.functions.numbers import clean_number, coalesce_zero
from podium.functions.reuse import reusable
from podium.functions.text import BYTE_ORDER_MARK, WHITE_SPACE
from podium.functions.times import format_age
from podium.operators.eligibility import normalize_ids
from podium.operators.prizes import assign_prizes, clean_schedule
from podium.operators.ranking import BOARD_COLUMNS, METRICS, top_n_by_name

# Expected headers for each file kind, matched case-insensitively after trimming.
BOARD_HEADERS = ("username", "score", "purple", "legendaries", "userid")
PRIZE_HEADERS = ("rank", "tokens", "usd")
DENY_ID_HEADERS = ("userid", "user_id", "user id")

_RECORDS_PER_BLOCK = 1000


def filter_by_kind(files: DataFrame, *kinds: str) -> DataFrame:
    """Keep the files whose ``file_kind`` exactly matches one of ``kinds``."""
    return files.filter(F.col("file_kind").isin(*kinds))


def clean_file_text(exact: bool = False) -> Column:
    """Strip carriage returns and surrounding whitespace from ``content``; null if it is then empty.

    With ``exact``, only characters that are not part of a record's cells are stripped.
    """
    if exact:
        padding_pattern = rf"\A[{WHITE_SPACE}{BYTE_ORDER_MARK}]++|[\r\n]++\z|\r(?=\n)"
        return F.nullif(
            F.regexp_replace("content", f'("[^"]*+"?+)|{padding_pattern}', "$1"),
            F.lit(""),
        )
    without_cr = F.replace(F.col("content"), F.lit("\r"), F.lit(""))
    return F.nullif(
        F.btrim(without_cr, F.lit(WHITE_SPACE + BYTE_ORDER_MARK)), F.lit("")
    )


def with_header(files: DataFrame, exact: bool = False) -> DataFrame:
    """Add each file's ``text``, ``separator`` and ``header`` cells; all null for an empty file."""
    for name, column in _header_column_exprs(exact):
        files = files.withColumn(name, column)
    return files


@reusable
def header_index(name: str) -> Column:
    """Return the 0-based index of the last header cell matching ``name``, or null if absent."""
    return F.array_max(column_indexes(F.col("header"), name))


def split_records(files_with_header: DataFrame, key: str) -> DataFrame:
    """Explode files into records with a ``record_no`` (0 is the header) and raw, quoted ``cells``."""
    records = _repartition_by_record_block(
        files_with_header, key, QUOTES_ANYWHERE.records(F.col("text"))
    )
    return records.withColumn("cells", _raw_cells())


def parse_delimited_cells(files: DataFrame, key: str) -> DataFrame:
    """Parse files into one row per cell, detecting each file's separator from its header."""
    cells = split_records(with_header(files), key).select(
        key, "record_no", "separator", F.posexplode("cells").alias("index", "raw")
    )
    return cells.select(
        key,
        "record_no",
        (F.col("index") + 1).alias("cell_no"),
        "separator",
        QUOTES_ANYWHERE.unquote(F.col("raw")).alias("cell"),
    )


def select_cells_by_header(
    files_with_header: DataFrame, key: str, headers: Mapping[str, str]
) -> DataFrame:
    """Return one row per data record, with a string column for each requested header.

    ``headers`` maps column names to headers. A value is null if its header or cell is missing.
    """
    indexed = files_with_header.withColumns(
        {name: header_index(header) for name, header in headers.items()}
    )
    cells = map(_cell_at, headers)
    return (
        split_records(indexed, key)
        .filter("record_no > 0")
        .select(key, "record_no", *cells)
    )


def parse_board_cells(files: DataFrame, key: str, exact: bool = False) -> DataFrame:
    """Parse the five leaderboard columns of every record as strings."""
    return select_cells_by_header(
        with_header(files, exact), key, dict(zip(BOARD_COLUMNS, BOARD_HEADERS))
    )


def board_rows(files: DataFrame, key: str, exact: bool = False) -> DataFrame:
    """Parse typed board records. Missing names become empty; missing or invalid metrics become 0."""
    return (
        parse_board_cells(files, key, exact)
        .withColumns(_parse_metric_columns())
        .fillna({"username": ""})
    )


def parse_prize_rows(
    files: DataFrame, key: str, token_header: str = "tokens"
) -> DataFrame:
    """Parse one typed prize per file and rank, skipping files that lack a required column."""
    headers = {"rank_text": "rank", "tokens_text": token_header, "usd_text": "usd"}
    has_all_headers = sum(map(header_index, headers.values())).isNotNull()
    validated = with_header(files).withColumn(
        "text", F.when(has_all_headers, F.col("text"))
    )
    lines = select_cells_by_header(validated, key, headers).withColumnRenamed(
        "record_no", "line_no"
    )
    return clean_schedule(lines, [key]).drop("line_no")


def parse_deny_ids(files: DataFrame, key: str) -> DataFrame:
    """Parse the distinct ids of each deny list, a standard CSV that always starts with a header."""
    dialect = QUOTES_AT_START
    separator = F.lit("comma")
    # Trailing carriage returns need no special handling: they are trimmed with other whitespace.
    text = F.regexp_replace("content", rf"\A{BYTE_ORDER_MARK}", "")
    header = dialect.cells(dialect.first_record(text), separator)
    id_index = coalesce_zero(F.array_min(column_indexes(header, *DENY_ID_HEADERS)))
    records = _repartition_by_record_block(
        files.withColumn("id_index", id_index), key, dialect.records(text)
    )
    id_cell = dialect.unquote(
        F.get(dialect.raw_cells(F.col("record"), separator), F.col("id_index"))
    )
    # The explode prevents the blank-id filter from being pushed down below the repartition.
    ids = records.filter("record_no > 0").select(
        key, F.explode(F.array(id_cell)).alias("user_id")
    )
    return normalize_ids(ids, "user_id").distinct()


def site_payouts(files: DataFrame, contest: Contest = MAIN_CONTEST) -> DataFrame:
    """Rank each site's published leaderboard and assign prizes from that site's prize file."""
    boards = board_rows(filter_by_kind(files, "board"), "site_id")
    ranked = top_n_by_name(
        boards, contest.board_size, ["site_id"], last_resort="record_no"
    )
    prizes = parse_prize_rows(filter_by_kind(files, "prizes"), "site_id")
    payouts = assign_prizes(ranked, prizes, contest.last_paid_rank, ["site_id"])
    return payouts.select("site_id", "rank", *BOARD_COLUMNS, "tokens", "usd")


def get_board_statuses(files: DataFrame) -> DataFrame:
    """Return each site's ``board`` status: ``missing``, ``empty`` (not even a header) or ``ok``."""
    not_blank = F.col("content").rlike(f"[^{WHITE_SPACE}{BYTE_ORDER_MARK}]")
    not_blank = F.coalesce(not_blank, F.lit(False))
    has_text = F.max(F.when(F.col("file_kind") == "board", not_blank))
    status = F.when(has_text, "ok").when(~has_text, "empty").otherwise("missing")
    return files.groupBy("site_id").agg(status.alias("board"))


def compute_site_freshness(files: DataFrame, as_of: datetime) -> DataFrame:
    """Return each site's last update time and age.

    Uses the probe file's modification time, falling back to the board file's, then to ``as_of``.
    """
    kinds = ("probe", "board")
    modified_times = files.groupBy("site_id").agg(
        *(
            F.max(F.when(F.col("file_kind") == k, F.col("modified_at"))).alias(k)
            for k in kinds
        )
    )
    updated_at = F.coalesce(*kinds, F.lit(as_of))
    source = F.coalesce(
        *(F.when(F.col(kind).isNotNull(), kind) for kind in kinds), F.lit("clock")
    )
    return modified_times.select(
        "site_id",
        updated_at.alias("updated_at"),
        source.alias("source"),
        format_age(updated_at, as_of).alias("label"),
    )


def _repartition_by_record_block(
    files: DataFrame, key: str, records: Column
) -> DataFrame:
    numbered = files.select("*", F.posexplode(records).alias("record_no", "record"))
    return numbered.repartition(key, F.expr(f"record_no div {_RECORDS_PER_BLOCK}"))


@reusable
def _header_column_exprs(exact: bool) -> tuple[tuple[str, Column], ...]:
    return (
        ("text", clean_file_text(exact)),
        ("header", QUOTES_ANYWHERE.first_record(F.col("text"))),
        ("separator", detect_separator(F.col("header"))),
        ("header", QUOTES_ANYWHERE.cells(F.col("header"), F.col("separator"))),
    )


@reusable
def _raw_cells() -> Column:
    return QUOTES_ANYWHERE.raw_cells(F.col("record"), F.col("separator"))


@reusable
def _cell_at(index: str) -> Column:
    return QUOTES_ANYWHERE.unquote(F.get("cells", F.col(index))).alias(index)


@reusable
def _parse_metric_columns() -> dict[str, Column]:
    return {name: clean_number(F.col(name)) for name in METRICS}
