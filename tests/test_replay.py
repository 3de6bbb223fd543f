"""Tests for writing a table as micro-batches for stream replay."""

from pyspark.sql import DataFrameWriter

from podium.streaming.replay import _write_batches
from tests.support import after_mid_contest, claim_event, make_df, rows


def test_writes_batches_without_sorting_events(spark, tmp_path, monkeypatch):
    events = [
        claim_event("a", n, at=after_mid_contest(minutes=7 * n % 30)) for n in range(30)
    ]
    plans = []
    write_parquet = DataFrameWriter.parquet
    path = str(tmp_path / "batches")

    def write_and_capture_plan(writer, path, **options):
        write_parquet(writer, path, **options)
        spark.read.parquet(path).createOrReplaceTempView("batches")
        plans.append(
            spark.sql("EXPLAIN INSERT INTO batches SELECT * FROM batches").first()[0]
        )
        spark.catalog.dropTempView("batches")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
    _write_batches(make_df(spark, "game_events", events), "received_at", 3, path)
    [plan] = plans
    assert "WriteFiles" in plan and "Sort [" not in plan
    written_df = spark.read.parquet(path)
    assert rows(written_df.drop("batch")) == events
    batch_ids = [batch for _, batch in rows(written_df.select("received_at", "batch"))]
    assert batch_ids == [0] * 10 + [1] * 10 + [2] * 10
