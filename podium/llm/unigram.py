"""A baseline unigram language model with exact counts and add-one (Laplace) smoothing.

Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending one end token.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.numbers import log_bucket
from podium.llm.arrays import segment_sums
from podium.llm.tasks import (
    Batches,
    OutputBatches,
    list_array,
    map_batches,
    chunk_text_batches,
)
from podium.llm.text import WHITE_SPACE_TABLE, select_id_and_text, split_words
from podium.operators.joins import SaltedRows
from podium.sources.scratch import stage, workspace

_CHUNK_BYTES = 2**21
_MAX_WORDS_IN_MEMORY = 2_000_000
_MAX_COMMON_WORD_LENGTH = 32
_PARTIAL_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_known bigint, log_counts double, rest array<binary>"


def compute_unigram_scores(
    docs: DataFrame, train_docs: DataFrame, max_common_words: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per row.

    With N training tokens and a vocabulary of size V, a token seen c times has probability
    (c + 1) / (N + V + 1). ``base_score`` is the sum of the log10 probabilities. Up to
    ``max_common_words`` frequent, short words are broadcast for map-side lookup. The rest are
    joined, so the limit does not affect the results.

    Null or empty text has only the end token. Ids may be null or duplicated, and duplicate training
    rows are each counted. If the training set is empty, every token has probability 1.
    """
    with workspace(docs.sparkSession, "unigram") as work:
        partial_counts_df = map_batches(
            select_id_and_text(train_docs), _count_words, "word binary, n bigint"
        )
        counts_df = work.stage(
            partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
        )
        num_words, vocab_size = counts_df.selectExpr(
            "coalesce(sum(n), 0)", "count(*)"
        ).first()
        num_end_tokens = train_docs.count()
        common_counts = _collect_top_words(counts_df, max_common_words)

        partial_scores_df = _score_common_words(docs, common_counts).withColumn(
            "row", F.monotonically_increasing_id()
        )
        partial_scores_df = work.stage(partial_scores_df)
        rare_df = SaltedRows(
            partial_scores_df.selectExpr("row", "explode(rest) AS word"), "word"
        ).join(counts_df)
        rare_df = rare_df.groupBy("row").agg(
            F.expr("count(*) AS rare"), F.expr("sum(log10(n + 1)) logs")
        )
        num_tokens = F.col("n_words") + 1
        log_counts = (
            F.col("log_counts")
            + F.expr("coalesce(logs, 0)")
            + math.log10(num_end_tokens + 1)
        )
        log_denominator = math.log10(
            num_words + num_end_tokens + vocab_size + min(num_end_tokens, 1) + 1
        )
        return stage(
            partial_scores_df.join(rare_df, "row", "left").select(
                "doc_id",
                num_tokens.alias("n_tokens"),
                (F.expr("n_known + coalesce(rare, 0)") + min(num_end_tokens, 1)).alias(
                    "n_known"
                ),
                F.lit(num_words + num_end_tokens).cast("bigint").alias("train_tokens"),
                (log_counts - num_tokens * log_denominator).alias("base_score"),
            )
        )


def _count_words(batches: Batches) -> OutputBatches:
    def merge_counts(tables: list[pa.Table]) -> dict:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return {
            "word": sums["word"].combine_chunks(),
            "n": sums["n_sum"].combine_chunks(),
        }

    buffered_counts = []
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        vocabulary, codes, _ = split_words(chunk["text"], WHITE_SPACE_TABLE)
        buffered_counts.append(
            pa.table({"word": vocabulary.cast(pa.binary()), "n": np.bincount(codes)})
        )
        if sum(map(len, buffered_counts)) > _MAX_WORDS_IN_MEMORY:
            yield merge_counts(buffered_counts)
            buffered_counts = []
    if buffered_counts:
        yield merge_counts(buffered_counts)


def _collect_top_words(counts_df: DataFrame, max_words: int) -> pa.Table:
    """Collect frequent short words, using a histogram cutoff so at most ``max_words`` reach the driver."""
    short_words_df = counts_df.filter(F.length("word") <= _MAX_COMMON_WORD_LENGTH)
    bucket_col = log_bucket(F.col("n"), steps=8)
    histogram = sorted(
        short_words_df.groupBy(bucket_col).count().collect(), reverse=True
    )
    running_totals = accumulate(num_words for _, num_words in histogram)
    cutoff = next(
        (
            bucket
            for (bucket, _), total in zip(histogram, running_totals)
            if total > max_words
        ),
        -1,
    )
    return short_words_df.filter(bucket_col > cutoff).toArrow()


def _score_common_words(docs: DataFrame, common_counts: pa.Table) -> DataFrame:
    counts_broadcast = docs.sparkSession.sparkContext.broadcast(common_counts)

    def score_batches(batches: Batches) -> OutputBatches:
        count_by_word = None
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            count_by_word = count_by_word or dict(
                zip(
                    *(
                        column.to_numpy().tolist()
                        for column in counts_broadcast.value.columns
                    )
                )
            )
            vocabulary, codes, offsets = split_words(chunk["text"], WHITE_SPACE_TABLE)
            words = vocabulary.to_numpy(zero_copy_only=False)
            counts = np.array([count_by_word.get(word, 0) for word in words], np.int64)
            unmatched = np.flatnonzero((counts == 0)[codes])
            unmatched_offsets = np.searchsorted(unmatched, offsets)
            yield {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(offsets),
                "n_known": np.diff(offsets - unmatched_offsets),
                "log_counts": segment_sums(np.log10(counts + 1)[codes], offsets),
                "rest": list_array(
                    vocabulary.take(codes[unmatched]), unmatched_offsets
                ),
            }

    return map_batches(select_id_and_text(docs), score_batches, _PARTIAL_SCORE_SCHEMA)
