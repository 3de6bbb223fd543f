"""Helpers for building small inputs and comparing results. All IDs and names are synthetic."""

from __future__ import annotations

import csv
import json
import os
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from podium.contest import utc_datetime
from podium.sources.tables import SCHEMAS

CLAIM = "ClaimChallengesAction"
UNLOCK = "UnlockChallengeAction"
DRAW = "SpendGachaAction"
MID_CONTEST = utc_datetime(2025, 9, 25)
EARLY_SIGNUP = utc_datetime(2025, 9, 1)

_event_ids = count(1)


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def direct(amount: object) -> str:
    return json.dumps({"output": {"purpleStones": {"amount": amount}}})


def nested(amount: object) -> str:
    return json.dumps({"output": {"rewards": {"purpleStones": {"amount": amount}}}})


def drawn(*rarities: object) -> str:
    return json.dumps({"output": [{"rarity": rarity} for rarity in rarities]})


def event(
    user_id: str | None,
    name: str | None,
    payload: str | None,
    at: datetime | None = MID_CONTEST,
    received: datetime | None = None,
) -> tuple:
    """Build an event log row with an auto-incrementing event ID."""
    return (next(_event_ids), user_id, at, name, payload, received or at or MID_CONTEST)


def claim_event(
    user_id: str | None, amount: object, **timestamps: datetime | None
) -> tuple:
    return event(user_id, CLAIM, direct(amount), **timestamps)


def draw_event(
    user_id: str | None, *rarities: object, **timestamps: datetime | None
) -> tuple:
    return event(user_id, DRAW, drawn(*rarities), **timestamps)


def after_mid_contest(**duration: float) -> datetime:
    """Return MID_CONTEST offset by the given duration."""
    return MID_CONTEST + timedelta(**duration)


def arrow_table(schema: str, values: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in values], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, values: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(schema, values), SCHEMAS.get(schema, schema)
    )


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted nulls first, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate(
    spark: SparkSession, column_fn: Callable, data_type: str, values: Iterable
) -> list:
    """Apply a column function to each value."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return (
        df.select(column_fn(df["value"]).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def make_eligible_accounts(*user_ids: str) -> list[tuple]:
    """Build eligible account rows with names derived from their user IDs."""
    return [(user_id, f"name of {user_id}", EARLY_SIGNUP) for user_id in user_ids]


def read_csv_records(path: str | Path) -> list[list[str]]:
    """Read all CSV files under a path with the standard csv reader, keeping one header row."""
    records = []
    for part_file in sorted(Path(path).rglob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            records += list(csv.reader(file))[1 if records else 0 :]
    return records


def run_duckdb_sql(sql: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any row order. Only floats use a tolerance."""

    def normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition(", tz")[0]) for field in table.schema
        ]

    assert normalize_schema(actual) == normalize_schema(expected), (
        normalize_schema(actual),
        normalize_schema(expected),
    )
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        approx_row = tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == approx_row, (actual_row, expected_row)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
