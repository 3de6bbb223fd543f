"""Tests for versioned tables, exports and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from podium.sources.exports import read_export, write_export
from podium.sources.files import Folder
from podium.sources.scratch import shared_folder, unique_scratch_path, workspace
from podium.sources.store import KeyedTable, StoredTable
from tests.support import make_df, rows


def create_key_value_df(spark, *records):
    return make_df(spark, "value string, key int", list(records))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_key_value_df(spark, ("old", 1)))
    old_snapshot_df = table.read()

    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr(
                "string(raise_error('stop')) AS value", "1 AS key"
            )
        )
    assert rows(StoredTable(spark, tmp_path).read()) == [("old", 1)]

    StoredTable(spark, tmp_path).replace(create_key_value_df(spark, ("new", 1)))
    assert rows(table.read()) == [("new", 1)]
    assert rows(old_snapshot_df) == [("old", 1)]


def test_batch_appends_are_idempotent_in_any_order(spark, tmp_path):
    for batch_id in (1, 4, 2, 4, 3, 1):
        StoredTable(spark, tmp_path).append(
            create_key_value_df(spark, ("x", batch_id)), batch_id
        )
    table = StoredTable(spark, tmp_path)
    assert rows(table.read()) == [("x", 1), ("x", 2), ("x", 3), ("x", 4)]
    assert table.version == 4
    assert not table.has_batch(0) and not table.has_batch(5)


def test_compaction_limits_directory_count_and_preserves_rows(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    dir_counts = []
    for batch_id in range(10):
        table.append(create_key_value_df(spark, ("x", batch_id)), batch_id, fold=3)
        dir_counts.append(len(table.folders()))
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert rows(table.read()) == [("x", batch_id) for batch_id in range(10)]


def test_partition_overwrite_preserves_files_in_other_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path, partition_by="key")
    table.replace(create_key_value_df(spark, ("a", 1), ("b", 2), ("c", 3)))
    unchanged_dir = table.folders()[0]
    table.replace_partitions(create_key_value_df(spark, ("d", 2)), clear=[3])
    assert rows(table.read()) == [("a", 1), ("d", 2)]
    assert unchanged_dir in table.folders()
    table.replace_partitions(create_key_value_df(spark), clear=[1, 2])
    assert rows(table.read()) == []


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], compact_after=2, buckets=1)
    table.upsert(create_key_value_df(spark, ("a", 1), ("b", 2), ("c", 3)), batch=0)
    table.upsert(
        create_key_value_df(spark, (None, 1)),
        batch=1,
        delete=create_key_value_df(spark, ("b", 2), ("c", 3)),
    )
    table.upsert(create_key_value_df(spark, ("back", 2)), batch=2)
    table.upsert(create_key_value_df(spark, ("repeated", 1)), batch=1)
    assert rows(table.read()) == [(None, 1), ("back", 2)]
    assert rows(
        table.matching(create_key_value_df(spark, ("", 2), ("", 3))).select("value")
    ) == [("back",)]
    assert len(StoredTable(spark, tmp_path).folders()) == 2


def test_partitions_are_compacted_independently(spark, tmp_path):
    table = StoredTable(spark, tmp_path, partition_by="key")
    table.append(create_key_value_df(spark, ("idle", 1)), fold=2)
    [unchanged_dir] = table.folders()
    for value in "abcd":
        table.append(create_key_value_df(spark, (value, 2)), fold=2)
    assert len(table.folders()) == 2 and unchanged_dir in table.folders()
    assert rows(table.read([2])) == [(value, 2) for value in "abcd"]


def test_single_key_lookup_and_upsert_access_only_one_bucket(spark, tmp_path):
    KeyedTable(spark, tmp_path, ["key"], buckets=10).upsert(
        create_key_value_df(spark, *zip("x" * 99, range(99)))
    )
    table = KeyedTable(spark, tmp_path, ["key"], 2)
    original_dirs = StoredTable(spark, tmp_path).folders()
    assert (
        len(table.matching(create_key_value_df(spark, ("", 7))).inputFiles()) == 1
        and len(original_dirs) == 10
    )
    table.upsert(create_key_value_df(spark, ("new", 7)))
    assert len({*original_dirs} - {*StoredTable(spark, tmp_path).folders()}) == 1
    assert rows(table.read().filter("key IN (7, 8)")) == [("new", 7), ("x", 8)]


def test_large_bucket_sort_is_split_across_tasks(spark, tmp_path, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    table = KeyedTable(spark, tmp_path, ["id"], buckets=1)
    table.upsert(spark.range(8_000, numPartitions=8))
    ids_per_file = [
        pq.read_table(file)["id"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert max(map(len, ids_per_file)) <= 2_000 and all(
        ids == sorted(ids) for ids in ids_per_file
    )
    assert rows(table.read()) == [(n,) for n in range(8_000)]


def test_retention_deletes_only_expired_versions_written_by_same_instance(
    spark, tmp_path
):
    StoredTable(spark, tmp_path).replace(create_key_value_df(spark, ("earlier run", 0)))
    table = StoredTable(spark, tmp_path, keep_versions=2)
    snapshots = []
    for version in range(1, 5):
        snapshots.append(table.read())
        table.replace(create_key_value_df(spark, ("this run", version)))
    assert len(list(tmp_path.glob("write_id=*"))) == 3
    assert rows(snapshots[0]) == [("earlier run", 0)]
    assert rows(snapshots[-1]) == [("this run", 3)]
    assert rows(table.read()) == [("this run", 4)]


def test_retention_preserves_directories_referenced_by_current_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path, partition_by="key", keep_versions=1)
    table.append(create_key_value_df(spark, ("idle", 1)), fold=2)
    for value in "abcd":
        table.append(create_key_value_df(spark, (value, 2)), fold=2)
    assert sorted(map(str, tmp_path.glob("*/write_id=*"))) == sorted(table.folders())
    assert rows(table.read()) == [*((value, 2) for value in "abcd"), ("idle", 1)]
    with pytest.raises(ValueError):
        StoredTable(spark, tmp_path, keep_versions=0)


def test_export_contains_only_last_successful_write(spark, tmp_path):
    path = str(tmp_path / "export")
    for value in ("old", "new"):
        write_export(create_key_value_df(spark, (value, 1)), path)
    with pytest.raises(PySparkException):
        write_export(
            spark.range(9).selectExpr("if(id < 8, 'part', raise_error('stop')) v"), path
        )
    all_files_df = spark.read.option("recursiveFileLookup", True).parquet(path)
    assert rows(all_files_df) == rows(read_export(spark, path)) == [("new", 1)]


def test_export_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_export(create_key_value_df(spark), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_workspace_deletes_staged_tables_on_release_and_exit(spark):
    with workspace(spark, "test") as scratch:
        staged_dfs = [
            scratch.stage(create_key_value_df(spark, ("x", 1)).coalesce(1))
            for _ in range(2)
        ]
        files = [Path(df.inputFiles()[0].removeprefix("file://")) for df in staged_dfs]
        scratch.release(staged_dfs[0])
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()


def test_compaction_and_retention_apply_to_staged_directories(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "table", partition_by="key", keep_versions=1)
    for value in "ab":
        with workspace(spark, "test", under=str(tmp_path)) as scratch:
            staged_df = scratch.stage(
                create_key_value_df(spark, (value, 1), (value, 2)), partition_by="key"
            )
            table.append(staged_df, fold=2, staged=scratch.partitions(staged_df))
    assert rows(table.read()) == [("a", 1), ("a", 2), ("b", 1), ("b", 2)]
    assert len(list(tmp_path.rglob("write_id=*"))) == len(table.folders()) == 2


def test_existing_commit_file_is_not_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("commit", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("commit", "second")
    assert Path(tmp_path, "commit").read_text() == "first"


def test_scratch_paths_are_unique_and_under_shared_directory(spark):
    first_path = unique_scratch_path(spark, "x")
    second_path = unique_scratch_path(spark, "x")
    assert first_path != second_path and first_path.startswith(shared_folder(spark))


def test_cluster_does_not_fall_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
