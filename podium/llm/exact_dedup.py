"""Incremental exact deduplication of a document folder using stateful streaming.

Texts are duplicates if they are identical after removing all ASCII whitespace. One stream hashes
each new document once. A second stores the id and location (file and row) of the first document
seen for each digest, in RocksDB with no TTL. The state holds no text: when a digest recurs, both
texts are read from their source files and compared in full to detect hash collisions.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from podium.operators.joins import SaltedRows, broadcast_if_small
from podium.session import using_settings
from podium.sources.files import Folder, escape_glob
from podium.sources.scratch import Workspace, stage, workspace
from podium.sources.store import StoredTable

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_OCCURRENCE_SCHEMA = "digest binary, doc_id bigint, code_points int, place struct<file:string, row:bigint>"
_DEDUP_RESULT_SCHEMA = (
    "digest binary, doc_id bigint, code_points int, first_id bigint, collision binary"
)

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class ExactDedupStream:
    """Deduplicates the Parquet files at ``source``, writing state and output to ``output_dir``.

    Files may be added at any time but must not be moved or deleted, since the state references
    them. Each micro-batch reads at most ``batch_bytes`` of files. A smaller ``digest_bytes``
    reduces the state size without changing the duplicate groups.

    Texts of any length are compared in full, and null texts are treated as empty. Every row is
    counted, so identical rows are duplicates of each other. Rows with a null id are grouped like
    any other. Columns other than ``doc_id`` and ``text`` are ignored. If the input is empty, so
    are both outputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output_dir: str,
        batch_bytes: int = 2**40,
        digest_bytes: int = 32,
    ) -> None:
        self.spark = spark
        self._source = source.rstrip("/")
        self._folder = Folder(spark, output_dir)
        self._batch_bytes = batch_bytes
        self._digest_bytes = digest_bytes
        self._verdicts = StoredTable(spark, f"{self._folder.path}/verdicts")

    def catch_up(self) -> ExactDedupStream:
        """Process all new files, then stop."""
        with using_settings(self.spark, _ROCKSDB_STATE_CONF):
            for build_writer in (self._hashing, self._matching):
                build_writer().trigger(availableNow=True).start().awaitTermination()
        return self

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Process new files continuously until the returned queries are stopped."""
        with using_settings(self.spark, _ROCKSDB_STATE_CONF):
            builders = (self._hashing, self._matching)
            return [
                build_writer().trigger(processingTime=interval).start()
                for build_writer in builders
            ]

    def verdicts(self) -> DataFrame:
        """Return every processed document with the ``first_id`` stored in the state for its digest.

        That id never changes. ``collision`` is null unless the two texts differ, in which case it
        holds this document's text so that colliding documents can be grouped by content.
        """
        if self._verdicts.exists():
            return self._verdicts.read()
        return self.spark.createDataFrame([], _DEDUP_RESULT_SCHEMA)

    def groups(self) -> DataFrame:
        """Return every document with its ``digest``, ``group_size`` and its group's ``keep_id``.

        In each duplicate group, the text with the most code points is ``kept``. Ties go to the
        smallest id, nulls last. Unlike ``first_id``, ``keep_id`` can change as documents arrive.
        """
        members = self.verdicts().withColumn("group", F.struct("digest", "collision"))
        sort_key = F.struct(-F.col("code_points"), F.isnull("doc_id"), "doc_id")
        groups = members.groupBy("group").agg(
            F.min(sort_key)["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
        )
        joined = SaltedRows(members, "group").join(stage(groups))
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        return joined.select("doc_id", "keep_id", "group_size", is_kept, "digest")

    def _hashing(self) -> DataStreamWriter:
        # A file stream cannot read a single file path, but it can read a glob that matches one.
        parent, _, name = escape_glob(self._source).rpartition("/")
        documents = self._read_stream(f"{parent}/{{{name}}}", _DOCUMENT_SCHEMA)
        occurrences = documents.select(
            F.substring(
                F.unhex(F.sha2(_content_bytes(), 256)), 1, self._digest_bytes
            ).alias("digest"),
            "doc_id",
            F.coalesce(F.length("text"), F.lit(0)).alias("code_points"),
            _place(),
        )
        self._folder.make("sightings")
        return occurrences.writeStream.format("parquet").options(
            path=f"{self._folder.path}/sightings",
            checkpointLocation=f"{self._folder.path}/hashing",
        )

    def _matching(self) -> DataStreamWriter:
        occurrences = self._read_stream(
            f"{self._folder.path}/sightings", _OCCURRENCE_SCHEMA
        )
        # The timestamp is checkpointed per micro-batch, so a replay picks the same first document.
        arrival_key = F.struct(
            F.current_timestamp().alias("at"), "place", "doc_id"
        ).alias("first")
        arrivals = occurrences.select("digest", arrival_key)
        state = arrivals.groupBy("digest").agg(F.min("first").alias("first"))
        combined = state.unionByName(occurrences, allowMissingColumns=True)
        writer = combined.writeStream.outputMode("update").foreachBatch(self._judge)
        return writer.option("checkpointLocation", f"{self._folder.path}/state")

    def _read_stream(self, path: str, schema: str) -> DataFrame:
        # By default, a file stream skips files more than a week older than the newest one.
        options = {"maxBytesPerTrigger": self._batch_bytes, "maxFileAge": "36500d"}
        return self.spark.readStream.schema(schema).options(**options).parquet(path)

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join a micro-batch to the state by digest, check for collisions and append the result."""
        with workspace(self.spark, "exact-dedup") as scratch:
            batch_df = scratch.stage(batch_df)
            state_entries = batch_df.filter("first IS NOT NULL").selectExpr(
                "digest", "first.doc_id AS first_id", "first.place AS first_place"
            )
            new_docs = batch_df.filter("first IS NULL").drop("first")
            joined = scratch.stage(SaltedRows(new_docs, "digest").join(state_entries))
            candidates = joined.filter("place != first_place").select(
                "place", "first_place"
            )
            results = joined.join(
                self._collisions(candidates, scratch), "place", "left"
            )
            self._verdicts.append(results.drop("place", "first_place"), batch_id)

    def _collisions(self, candidates: DataFrame, scratch: Workspace) -> DataFrame:
        locations = candidates.selectExpr(
            "explode(array(place, first_place)) AS place"
        ).distinct()
        contents = self._fetch(scratch.stage(locations), scratch)
        pairs = SaltedRows(candidates.join(contents, "place"), "first_place").join(
            contents.toDF("first_place", "first_content")
        )
        return pairs.filter("content != first_content").selectExpr(
            "place", "content AS collision"
        )

    def _fetch(self, locations: DataFrame, scratch: Workspace) -> DataFrame:
        """Read the normalized texts at the given locations, opening only the files needed."""
        counts_by_file = dict(locations.groupBy("place.file").count().collect())
        expected_count = sum(counts_by_file.values())
        if not expected_count:
            return locations.withColumn("content", F.lit(b""))
        files = [escape_glob(unquote(file)) for file in counts_by_file]
        documents = (
            self.spark.read.schema(_DOCUMENT_SCHEMA)
            .parquet(*files)
            .select(_place(), "text")
        )
        # A hash is a much smaller join key than a path, and a collision only fetches an extra text.
        hashes = broadcast_if_small(
            locations.select(F.xxhash64("place").alias("hash")), expected_count
        )
        matched = documents.join(
            hashes, F.xxhash64("place") == F.col("hash"), "left_semi"
        )
        contents = scratch.stage(
            matched.select("place", _content_bytes().alias("content"))
        )
        if contents.count() < expected_count:
            raise RuntimeError(
                f"files under {self._source} have changed since they were read"
            )
        return contents


def _content_bytes() -> Column:
    text = F.coalesce(F.col("text"), F.lit(""))
    for whitespace in " \t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(""))
    return text.cast("binary")


def _place() -> Column:
    return F.expr(
        "struct(_metadata.file_path AS file, _metadata.row_index AS row)"
    ).alias("place")
