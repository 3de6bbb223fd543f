"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from podium.session import using_settings
from podium.sources.files import Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder and a cluster gets an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="podium-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/podium/{purpose}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet. Slower than `pin`, but gives accurate size statistics.

    A checkpoint inherits the size estimate of its source plan, and iterative joins multiply
    those estimates until planning takes longer than execution. The files are deleted when the
    application exits.
    """
    path = unique_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path, partitionBy=partition_by)
    Folder(df.sparkSession, path).remove_on_exit()
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """A temporary directory for the intermediate tables of one step. See `workspace`."""

    def __init__(
        self, spark: SparkSession, purpose: str, under: str | None = None
    ) -> None:
        self.spark = spark
        path = (
            f"{under}/_{purpose}-{uuid.uuid4().hex}"
            if under
            else unique_scratch_path(spark, purpose)
        )
        self._folder = Folder(spark, path)
        self._tables: dict[str, DataFrame] = {}

    def stage(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` to the workspace and return a DataFrame that reads it back."""
        name = uuid.uuid4().hex
        path = f"{self._folder.path}/{name}"
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
        self._tables[name] = self.spark.read.schema(df.schema).parquet(path)
        return self._tables[name]

    def partitions(self, table: DataFrame) -> dict[str | None, str]:
        """Map each partition value of a table returned by `stage` to its directory."""
        [name] = [
            name for name, staged_df in self._tables.items() if staged_df is table
        ]
        partition_paths = {}
        for folder in self._folder.matching(f"{name}/*=*"):
            value = folder.partition("=")[2]
            partition_paths[None if value == _NULL_PARTITION else value] = (
                f"{self._folder.path}/{folder}"
            )
        return partition_paths

    def release(self, *tables: DataFrame) -> None:
        """Delete the files of tables returned by `stage`. They must not be read afterwards."""
        for name, staged_df in list(self._tables.items()):
            if any(staged_df is table for table in tables):
                self._folder.remove(name)
                del self._tables[name]

    def close(self) -> None:
        self._folder.remove()


@contextmanager
def workspace(
    spark: SparkSession, purpose: str, under: str | None = None
) -> Iterator[Workspace]:
    """Provide scratch space for a ``with`` block. `pin` or `stage` results that must outlive it.

    Inside the block, shuffle files are cleaned up as soon as each action finishes, so peak disk
    usage is that of the largest step rather than the sum of all steps. The workspace is a new
    subdirectory of ``under``, which defaults to the shared checkpoint directory.
    """
    scratch = Workspace(spark, purpose, under)
    with using_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        try:
            yield scratch
        finally:
            scratch.close()
