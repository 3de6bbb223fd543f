"""Helpers for running vectorized code in Spark tasks, over Arrow batches of bounded size.

A task function yields mappings from column name to a NumPy array, an Arrow array or a list. The
wrappers in this module convert them to record batches with the declared schema.
"""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from podium.llm.arrays import lengths_to_offsets, runs
from podium.operators.joins import get_shuffle_partitions
from podium.sources.files import Folder
from podium.sources.scratch import unique_scratch_path

Batches = Iterable[pa.RecordBatch]
OutputBatches = Iterator[Mapping[str, object]]

_TASKS_PER_CORE = 64

_contexts_with_library = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], OutputBatches], schema: str
) -> DataFrame:
    """Apply a function to the batches of each partition."""
    arrow_schema = _prepare_arrow_task(df, schema)

    def apply(batches):
        # Workers are reused across tasks, so release any buffers left over from earlier ones.
        pa.default_memory_pool().release_unused()
        return _to_record_batches(func(batches), arrow_schema)

    return df.mapInArrow(apply, schema)


def map_shards(
    df: DataFrame,
    num_shards: int,
    func: Callable[[pa.Table], OutputBatches],
    schema: str,
) -> DataFrame:
    """Group by the ``shard`` column (0 to ``num_shards`` - 1) and apply a function to each group."""
    arrow_schema = _prepare_arrow_task(df, schema)

    def apply(table):
        return pa.Table.from_batches(
            _to_record_batches(func(table), arrow_schema), arrow_schema
        )

    return _group_by_shard(df, num_shards).applyInArrow(apply, schema)


def map_shard_pairs(
    left: DataFrame,
    right: DataFrame,
    num_shards: int,
    func: Callable[[pa.Table, pa.Table], OutputBatches],
    schema: str,
) -> DataFrame:
    """Like `map_shards`, but cogroup two DataFrames by shard."""
    arrow_schema = _prepare_arrow_task(left, schema)

    def apply(left_table, right_table):
        return pa.Table.from_batches(
            _to_record_batches(func(left_table, right_table), arrow_schema),
            arrow_schema,
        )

    return (
        _group_by_shard(left, num_shards)
        .cogroup(_group_by_shard(right, num_shards))
        .applyInArrow(apply, schema)
    )


def chunk_text_batches(batches: Batches, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for first_row, num_rows in zip(*runs(starts // chunk_bytes)):
            yield batch.slice(first_row, num_rows)


def flatten_binary(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of `flatten_binary`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one list for each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in tasks, even on executors where it is not installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files("podium"), "podium")
    folder = Folder(spark, unique_scratch_path(spark, "library"))
    folder.create("podium-tasks.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/podium-tasks.zip")
    _contexts_with_library.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, package: Traversable, path: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())


def _group_by_shard(df: DataFrame, num_shards: int) -> GroupedData:
    """Group by shard, assigning shards to partitions round-robin to avoid hash partitioning skew."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    max_partitions = max(get_shuffle_partitions(df), _TASKS_PER_CORE * num_cores)
    return df.repartitionById(min(num_shards, max_partitions), "shard").groupBy("shard")


def _prepare_arrow_task(df: DataFrame, schema: str) -> pa.Schema:
    ship_library(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batches(
    output: OutputBatches, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in output:
        yield pa.RecordBatch.from_pydict(columns, arrow_schema)
