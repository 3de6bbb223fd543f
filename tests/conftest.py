"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from podium.session import build_session
from podium.sources.tables import SCHEMAS
from tests.support import arrow_table


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Thousands of small queries run faster without the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Fail if a stage is too large for codegen instead of falling back to slower execution.
        "spark.sql.codegen.fallback": "false",
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def set_conf(key: str, value: object) -> None:
        original_settings.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so small shuffles use all partitions, like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def write_tables(spark, tmp_path_factory):
    """Write rows as input tables and return their directory. Omitted tables are empty."""

    def write(**tables: list[tuple]) -> str:
        data_dir = tmp_path_factory.mktemp("tables")
        for name in SCHEMAS:
            pq.write_table(
                arrow_table(name, tables.pop(name, [])), data_dir / f"{name}.parquet"
            )
        assert not tables, f"unknown tables: {list(tables)}"
        return str(data_dir)

    return write
