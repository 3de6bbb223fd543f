"""Build a globally sorted index of captures from many archives using an external merge sort.

Each task sorts its input captures into a run. The runs are range-partitioned on shared boundaries,
and one task per partition merges its segment of each run with a loser tree. A boundary can fall
between any two captures, so a single URL's history can span multiple partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.arrays import runs
from podium.llm.tasks import Batches, OutputBatches, map_batches
from podium.llm.urls import url_key
from podium.operators.joins import SaltedRows, get_shuffle_partitions
from podium.operators.ordered import with_running_totals
from podium.sources.scratch import stage, workspace

_CAPTURE_SCHEMA = (
    "url_key string, fetched_us bigint, file string, offset bigint, length bigint, url string,"
    " page_id bigint, record_type string, payload_bytes bigint, payload_digest string,"
    " refers_to bigint"
)
_SORT_COLUMNS = ("url_key", "fetched_us", "file", "offset")
_NULL_TIMESTAMP = -(2**63)


def loser_tree_merge[Item](sorted_runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Perform a stable k-way merge of sorted runs with log2(k) comparisons per item.

    Each internal node stores the loser of the comparison at that node. When the winning run
    advances, its next item is compared only with the losers on its leaf-to-root path.
    """
    iterators = [iter(run) for run in sorted_runs]
    num_runs = len(sorted_runs)

    def next_entry(run_index: int) -> tuple:
        item = next(iterators[run_index], None)
        return item is None, item, run_index

    losers = [None] * num_runs
    winners = [None] * num_runs + [next_entry(i) for i in range(num_runs)]
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run_index = winners[1] if num_runs else (True, None, 0)
    while not exhausted:
        yield item
        winner = next_entry(run_index)
        node = num_runs + run_index
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
        exhausted, item, run_index = winner


def write_capture_index(
    records_df: DataFrame, path: str, range_captures: int = 250_000
) -> None:
    """Write records from `read_archives` to a new directory, sorted by URL key and fetch time.

    Reading the files in filename order yields the global sort order. ``part`` is the range
    partition id and ``row`` is the row index within it. Ties are broken by archive file and offset,
    and captures with a missing URL or timestamp sort first. Each task holds about
    ``range_captures`` index entries in memory.
    """
    columns = [field.split()[0] for field in _CAPTURE_SCHEMA.split(",")]
    fetched_us = F.coalesce(F.unix_micros("fetched_at"), F.lit(_NULL_TIMESTAMP)).alias(
        "fetched_us"
    )
    captures_df = records_df.select(
        url_key(F.col("url")).alias("url_key"), fetched_us, *columns[2:]
    )

    def merge_partition(batches: Batches) -> OutputBatches:
        if not (batches := list(batches)):
            return
        table = pa.concat_batches(batches)
        keys = list(
            zip(*(table[name].to_pylist() for name in _SORT_COLUMNS), range(len(table)))
        )
        # Rows with consecutive `place` values form a sorted segment, regardless of shuffle order.
        segments = runs(table["place"].to_numpy() - np.arange(len(table)))
        merged_keys = loser_tree_merge(
            [keys[start : start + size] for start, size in zip(*segments)]
        )
        table = table.take([key[-1] for key in merged_keys])
        yield {**{name: table[name] for name in columns}, "row": np.arange(len(table))}

    with workspace(records_df.sparkSession, "capture-index") as scratch:
        sorted_df = captures_df.sortWithinPartitions(*_SORT_COLUMNS)
        runs_df = scratch.stage(
            sorted_df.withColumn("place", F.monotonically_increasing_id())
        )
        num_partitions = max(
            math.ceil(runs_df.count() / range_captures),
            get_shuffle_partitions(records_df),
        )
        partitioned_df = runs_df.repartitionByRange(num_partitions, *_SORT_COLUMNS)
        merged_df = map_batches(
            partitioned_df, merge_partition, f"{_CAPTURE_SCHEMA}, row bigint"
        )
        merged_df.withColumn("part", F.spark_partition_id()).write.parquet(path)


def read_capture_histories(spark: SparkSession, path: str) -> DataFrame:
    """Read a capture index, adding each capture's global ``position`` and per-URL sequence number.

    ``capture_no`` is the one-based chronological row number within a URL key, and ``captures`` is
    the total count for that key.
    """
    index_df = spark.read.schema(f"{_CAPTURE_SCHEMA}, row bigint, part int").parquet(
        path
    )
    # One row per range partition, so this is small enough to broadcast.
    offsets_df = with_running_totals(
        index_df.groupBy("part").count(), [], ["part"], sums={"end": "count"}
    )
    positioned_df = index_df.join(F.broadcast(offsets_df), "part")
    positioned_df = positioned_df.withColumn(
        "position", F.expr("end - count + row + 1")
    )
    url_stats_df = positioned_df.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("captures")
    )
    derived_columns = {
        "capture_no": F.expr("position - first + 1"),
        "fetched_at": F.timestamp_micros(
            F.nullif("fetched_us", F.lit(_NULL_TIMESTAMP))
        ),
    }
    joined_df = SaltedRows(positioned_df, "url_key").join(stage(url_stats_df))
    return joined_df.withColumns(derived_columns).drop(
        "part", "row", "count", "end", "first", "fetched_us"
    )
