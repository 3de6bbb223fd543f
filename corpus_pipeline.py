"""Pipeline that turns raw documents into shuffled token files for model training.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input schema, including any extra columns. Every stage returns
an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.llm.decontamination import drop_contaminated
from podium.llm.language_id import filter_by_language_confidence, train_language_model
from podium.llm.mixing import MixConfig, mix_sources
from podium.llm.near_dedup import drop_near_duplicates
from podium.llm.queries import read_table, rotating_weights
from podium.llm.token_files import token_index, write_token_files
from podium.sources.scratch import stage, unique_scratch_path, workspace


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labels and drop documents that clearly match no language.

    Texts that are null, empty or contain no letters are dropped. Unlabeled rows can pass the
    filter, but if no row is labeled, the model has no languages and every row is dropped.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster (nulls last)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight and shuffle, using the input word count as the budget.

    Null is treated as its own source. Each document is sampled at most three times, and documents
    with no words are excluded.
    """
    return mix_sources(docs, MixConfig(rotating_weights))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids in shuffled order and return each document's offset, size and checksum.

    A null or empty text produces only the end-of-document token.
    """
    path = output_dir or unique_scratch_path(spark, "training-tokens")
    write_token_files(docs, path, by_id=False)
    return token_index(spark, path)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing to Parquet between stages.

    Token files are written to ``output_dir``, or by default to a new directory under the shared
    scratch directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, output_fn) = STAGES
    with workspace(spark, "corpus-pipeline") as scratch:
        for _, stage_fn in transform_stages:
            previous_docs, docs = docs, scratch.stage(stage_fn(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return stage(output_fn(spark, docs, sf_dir, output_dir))
