"""Queries that run each corpus operator with default parameters on the tables in a directory."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.capture_index import read_capture_histories, write_capture_index
from podium.llm.context_mixing import score_documents, train_context_model
from podium.llm.decontamination import measure_contamination
from podium.llm.exact_dedup import ExactDedupStream
from podium.llm.language_id import predict_language, train_language_model
from podium.llm.mixing import MixConfig, Source, plan_mix
from podium.llm.near_dedup import cluster_near_duplicates
from podium.llm.substring_dedup import remove_duplicate_substrings
from podium.llm.token_files import token_index, write_token_files
from podium.llm.unigram import compute_unigram_scores
from podium.llm.warc import read_archives, write_archives
from podium.sources.scratch import unique_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``benchmark`` or ``pages`` from its Parquet file or directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group documents that are identical except for whitespace, keeping the longest per group.

    Reruns with the same ``output_dir`` are incremental and hash only new files.
    """
    folder = output_dir or unique_scratch_path(spark, "exact-duplicates")
    groups = (
        ExactDedupStream(spark, f"{data_dir}/documents.parquet", folder)
        .catch_up()
        .groups()
    )
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    prediction = predict_language(spark, train_language_model(docs.filter(~held_out)))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored.select("doc_id", "held_out", "guess.*")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under context-mixing and unigram models.

    One seventh of the documents is held out from training.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=7)
    train_docs = docs.filter(~held_out)
    scores = score_documents(docs, train_context_model(train_docs))
    return scores.join(compute_unigram_scores(docs, train_docs), "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score"),
        (-F.col("bits") * math.log10(2)).alias("score"),
        "bits_per_byte",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, items).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids to ORC files, ordered by id, and return their index."""
    path = output_dir or unique_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return token_index(spark, path)


def page_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC, read the archives back and merge their captures into histories."""
    folder = output_dir or unique_scratch_path(spark, "page-archives")
    write_archives(read_table(spark, data_dir, "pages"), f"{folder}/archives")
    records = read_archives(spark, f"{folder}/archives", payloads=False)
    write_capture_index(records, f"{folder}/index")
    return read_capture_histories(spark, f"{folder}/index").select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "position", "capture_no", "captures"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a weighted Jaccard similarity threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "digest"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix with round-robin weights 1, 2 and 3."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), MixConfig(rotating_weights)
    ).usage()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
