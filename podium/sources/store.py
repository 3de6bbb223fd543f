"""File-based tables with atomic commits and idempotent batch writes.

Spark's overwrite mode deletes the old data before writing the new, so a failed job loses both.
Here every write is a plain Spark write to a new directory, followed by a small commit file listing
the directories that make up the table. Data files are immutable, and a table supports one writer at
a time. These tables hold internal job state; use `exports` for output to downstream consumers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.session import using_settings
from podium.sources.files import Folder


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
ZSTD_PARQUET = FileFormat("parquet", {"compression": "zstd"})


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    folders: Sequence[str] = ()
    schema: dict | None = None
    read_options: Mapping[str, str] = field(default_factory=dict)
    batch_ranges: Sequence[Sequence[int]] = ()
    appends: Mapping[str, int] = field(default_factory=dict)
    progress: Sequence[int] | None = None


class StoredTable:
    """A file-based table with atomic overwrites and appends.

    A write may include a ``batch`` ID, which is committed with the data so that repeating the
    batch is a no-op. The same commit stores ``progress``, which a job uses to track its input
    offset. Only writers need to specify the file format and the partition column.

    With ``keep_versions``, directories written by this instance are deleted once none of the last
    ``keep_versions`` versions references them. Readers must finish within that many commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        partition_by: str | None = None,
        keep_versions: int | None = None,
    ) -> None:
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("at least the current version must be kept")
        self.spark = spark
        self._root = Folder(spark, path)
        self._format = file_format
        self._partition_by = partition_by
        self._keep_versions = keep_versions
        self._known = _Commit()
        # Maps each directory written by this instance to the last version known to reference it.
        self._own_folders: dict[str, int] = {}

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._latest().number

    def exists(self) -> bool:
        return self.version > 0

    def has_batch(self, batch: int | None) -> bool:
        ranges = () if batch is None else self._latest().batch_ranges
        return any(first <= batch <= last for first, last in ranges)

    @property
    def last_batch(self) -> int:
        """The highest committed batch ID, or -1 if there is none."""
        return max((last for _, last in self._latest().batch_ranges), default=-1)

    @property
    def progress(self) -> Sequence[int] | None:
        return self._latest().progress

    def folders(self) -> list[str]:
        """Return the data directories of the current version. All others are superseded."""
        return [f"{self._root.path}/{folder}" for folder in self._latest().folders]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        commit = self._latest()
        if commit.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self._root.path}")
        if partitions is None:
            return self._read(commit, commit.folders)
        selected = {f"{self._partition_by}={value}" for value in partitions}
        return self._read(
            commit,
            [name for name in commit.folders if _parent_partition(name) in selected],
        )

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        if not self.has_batch(batch):
            self._commit(
                _build_append_commit(self._next(df, batch), [], self._write(df))
            )

    def append(
        self,
        df: DataFrame,
        batch: int | None = None,
        fold: int = 16,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
        progress: Sequence[int] | None = None,
        staged: Mapping[str | None, str] | None = None,
    ) -> None:
        """Append rows, with tiered compaction.

        Every ``fold``-th write to a partition compacts the directories added since its last
        compaction, every ``fold``-th compaction merges those results, and so on. After n batches, a
        partition has O(log n) directories and each row has been rewritten O(log n) times.
        ``compact_fn`` is applied to the rows being compacted.

        ``staged`` maps partition values (None for an unpartitioned table) to scratch directories
        that already contain exactly these rows, in the table's format and on its file system.
        They are moved into the table instead of rewritten. Columns not in ``df`` are never read.
        """
        if self.has_batch(batch):
            return
        commit = self._next(df, batch, progress)
        written = self._write(df) if staged is None else self._move_in(staged)
        commit, to_compact = _build_append_commit(commit, commit.folders, written), []
        for partition in map(_parent_partition, written):
            append_count = commit.appends[partition]
            merge_count = 1
            while fold > 1 and append_count % fold == 0:
                append_count = append_count // fold
                merge_count = merge_count + fold - 1
            if merge_count > 1:
                to_compact += [
                    name
                    for name in commit.folders
                    if _parent_partition(name) == partition
                ][-merge_count:]
        if to_compact:
            compaction_df = self._read(commit, to_compact)
            compacted = self._write(
                compact_fn(compaction_df) if compact_fn else compaction_df
            )
            commit = replace(
                commit, folders=[*sorted({*commit.folders} - {*to_compact}), *compacted]
            )
        self._commit(commit)

    def replace_partitions(
        self,
        df: DataFrame,
        batch: int | None = None,
        clear: Iterable[object] = (),
        progress: Sequence[int] | None = None,
    ) -> None:
        """Overwrite only the partitions that are present in ``df`` or listed in ``clear``."""
        if self.has_batch(batch):
            return
        commit = self._next(df, batch, progress)
        written = self._write(df)
        replaced = {
            *map(_parent_partition, written),
            *(f"{self._partition_by}={key}" for key in clear),
        }
        retained = [
            folder
            for folder in commit.folders
            if _parent_partition(folder) not in replaced
        ]
        self._commit(_build_append_commit(commit, retained, written))

    def reset(self) -> None:
        """Truncate the table and clear its batch history so that it can be rebuilt."""
        base = self._latest()
        self._commit(_Commit(base.number + 1, [], base.schema, base.read_options))

    def remove_superseded(self) -> list[str]:
        """Delete the superseded directories written by this instance and return the rest."""
        pattern = "*/write_id=*" if self._partition_by else "write_id=*"
        superseded = {*self._root.matching(pattern)} - {*self._latest().folders}
        unowned = superseded - self._own_folders.keys()
        self._remove_own(superseded - unowned)
        return [f"{self._root.path}/{folder}" for folder in sorted(unowned)]

    def _remove_own(self, folders: Iterable[str]) -> None:
        for folder in folders:
            del self._own_folders[folder]
            self._root.remove(folder)

    def _read(self, commit: _Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not folders:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self._root.path}/{folder}" for folder in folders]
        reader = self.spark.read.schema(schema).option("basePath", self._root.path)
        return reader.load(paths, **commit.read_options).drop("write_id")

    def _write(self, df: DataFrame) -> list[str]:
        write_id = self._new_write_id()
        folder = f"write_id={write_id}"
        options = self._format.write_options
        if self._partition_by is None:
            df.write.save(f"{self._root.path}/{folder}", self._format.name, **options)
            written = [folder]
        else:
            writer = df.withColumn("write_id", F.lit(write_id)).write.mode("append")
            writer = writer.options(**options).partitionBy(
                self._partition_by, "write_id"
            )
            writer.save(self._root.path, self._format.name)
            written = self._root.matching(f"*/{folder}")
        self._own_folders.update(dict.fromkeys(written, self._known.number))
        return written

    def _move_in(self, staged: Mapping[str | None, str]) -> list[str]:
        folder = f"write_id={self._new_write_id()}"
        moved = []
        for value, path in staged.items():
            name = (
                f"{self._partition_by}={value}/{folder}"
                if self._partition_by
                else folder
            )
            self._root.move_in(path, name)
            self._own_folders[name] = self._known.number
            moved.append(name)
        return moved

    def _new_write_id(self) -> str:
        # The random suffix stops a retry from colliding with files left by a failed attempt.
        return f"{self._known.number + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _next(
        self, df: DataFrame, batch: int | None, progress: Sequence[int] | None = None
    ) -> _Commit:
        base = self._latest()
        ranges = list(base.batch_ranges)
        if batch is not None:
            is_contiguous = ranges and ranges[-1][1] == batch - 1
            ranges.append((ranges.pop()[0] if is_contiguous else batch, batch))
        return replace(
            base,
            number=base.number + 1,
            schema=df.schema.jsonValue(),
            read_options={"format": self._format.name, **self._format.read_options},
            batch_ranges=ranges,
            progress=progress or base.progress,
        )

    def _commit(self, commit: _Commit) -> None:
        self._root.create_text(_commit_path(commit.number), json.dumps(asdict(commit)))
        # The previous version may have been committed by another writer.
        for version in (self._known, commit):
            referenced = self._own_folders.keys() & version.folders
            self._own_folders.update(dict.fromkeys(referenced, version.number))
        self._known = commit
        if self._keep_versions:
            cutoff = commit.number - self._keep_versions
            self._remove_own(
                [
                    name
                    for name, last_used in self._own_folders.items()
                    if last_used <= cutoff
                ]
            )

    def _latest(self) -> _Commit:
        # Commit numbers are contiguous, so an exponential search avoids listing all commits.
        number, step = self._known.number, 1
        while step:
            if self._root.exists(_commit_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._known.number:
            self._known = _Commit(
                **json.loads(self._root.read_text(_commit_path(number)))
            )
        return self._known


def _commit_path(number: int) -> str:
    return f"_commits/{number:08d}.json"


def _parent_partition(folder: str) -> str:
    return folder.rpartition("/")[0]


def _build_append_commit(
    commit: _Commit, retained: Sequence[str], written: Sequence[str]
) -> _Commit:
    append_counts = {
        partition: commit.appends.get(partition, 1)
        for partition in map(_parent_partition, retained)
    }
    for partition in map(_parent_partition, written):
        append_counts[partition] = append_counts.get(partition, 0) + 1
    return replace(commit, folders=[*retained, *written], appends=append_counts)


class KeyedTable:
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Rows are hash-partitioned into ``buckets`` buckets on the first key column, which must be
    non-null and keep the same type. The bucket count is fixed at creation and defaults to one per
    core. Changes are appended, and reads return the latest row for each key. A bucket is compacted
    every ``compact_after`` writes. See `StoredTable` for ``keep_versions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
        buckets: int | None = None,
        keep_versions: int | None = None,
    ) -> None:
        self._log = StoredTable(
            spark, path, partition_by="_bucket", keep_versions=keep_versions
        )
        self._root = Folder(spark, path)
        self._keys = list(keys)
        self._compact_after = compact_after
        self._buckets = buckets or spark.sparkContext.defaultParallelism

    def exists(self) -> bool:
        return self._log.exists()

    def has_batch(self, batch: int | None) -> bool:
        return self._log.has_batch(batch)

    @property
    def last_batch(self) -> int:
        return self._log.last_batch

    @property
    def progress(self) -> Sequence[int] | None:
        return self._log.progress

    def reset(self) -> None:
        self._log.reset()

    def read(self) -> DataFrame:
        return self._current(self._log.read())

    def matching(
        self,
        df: DataFrame,
        on: Sequence[str] | None = None,
        predicate: Column | None = None,
    ) -> DataFrame:
        """Return the stored rows that match ``df`` on the full key, or on the key prefix ``on``.

        ``df`` is evaluated twice, once to prune buckets and once for the join. ``predicate``
        filters the scan further. If it is true for one version of a row, it must be true for all
        later versions, including tombstones, whose non-key columns are null. Before the first
        write, the result is empty and has the schema of ``df``.
        """
        if not self.exists():
            return df.limit(0)
        bucket_key = self._keys[0]
        keys_df = df.select(*(on or self._keys)).distinct()
        key_stats_df = df.agg(
            F.collect_set(self._bucket()), F.min(bucket_key), F.max(bucket_key)
        )
        buckets, min_key, max_key = key_stats_df.first()
        stored_df = self._log.read(buckets).filter(
            F.lit(True) if predicate is None else predicate
        )
        if isinstance(min_key, (str, int)):
            stored_df = stored_df.filter(F.col(bucket_key).between(min_key, max_key))
        return self._current(stored_df.join(keys_df, keys_df.columns, "left_semi"))

    def upsert(
        self,
        df: DataFrame,
        batch: int | None = None,
        delete: DataFrame | None = None,
        progress: Sequence[int] | None = None,
    ) -> None:
        """Upsert ``df`` and remove the keys in ``delete``. Keys must be unique across both."""
        if not self._root.exists("_buckets"):
            self._root.create_text("_buckets", str(self._buckets))
        changes_df = self._stamp(df, deleted=False)
        if delete is not None:
            tombstones_df = self._stamp(delete.select(*self._keys), deleted=True)
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)

        def compact(log_df: DataFrame) -> DataFrame:
            return self._arranged(self._newest(log_df))

        # The rebalance hint requires AQE, which Spark disables in stateful streaming queries.
        with using_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            self._log.append(
                self._arranged(changes_df),
                batch,
                self._compact_after,
                compact,
                progress,
            )

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Buckets grow with the table, so rebalance to split large ones across tasks by size.
        # Sorting by key lets selective lookups skip most row groups in their buckets.
        return df.hint("rebalance", "_bucket").sortWithinPartitions(
            "_bucket", *self._keys
        )

    def _bucket(self) -> Column:
        num_buckets = int(self._root.read_text("_buckets"))
        return F.pmod(F.hash(self._keys[0]), F.lit(num_buckets))

    def _stamp(self, df: DataFrame, deleted: bool) -> DataFrame:
        metadata_cols = {
            "_version": F.lit(self._log.version),
            "_deleted": F.lit(deleted),
        }
        return df.withColumns({**metadata_cols, "_bucket": self._bucket()})

    def _newest(self, log_df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self._keys).orderBy(F.desc("_version"))
        ranked_df = log_df.withColumn("_age", F.row_number().over(latest_first))
        return ranked_df.filter("_age = 1").drop("_age")

    def _current(self, log_df: DataFrame) -> DataFrame:
        latest_df = self._newest(log_df) if self._log.version > 1 else log_df
        return latest_df.filter("NOT _deleted").drop("_version", "_deleted", "_bucket")
