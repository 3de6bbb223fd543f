"""Test the corpus queries on the sample tables and the corpus pipeline end to end."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from podium.llm import queries, queries_sql
from podium.llm.token_files import default_tokenizer, read_token_files
from tests.llm.support import (
    CLASHING_COLUMNS,
    DOCUMENT_SCHEMA,
    replace_words,
    random_text,
)
from tests.support import arrow_table, assert_same_table, data_dir, rows


@pytest.mark.parametrize("name", ["exact_duplicates", "benchmark_contamination"])
def test_query_matches_reference_sql(spark, name):
    input_dir = data_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, input_dir).toArrow(), expected)


def test_language_detection_is_accurate_on_held_out_documents(spark):
    docs_df = queries.read_table(spark, data_dir("sf0.01"), "documents")
    held_out_df = queries.document_languages(spark, data_dir("sf0.01")).filter(
        "held_out"
    )
    assert (
        held_out_df.join(docs_df, "doc_id")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )


def write_corpus(corpus_dir, docs, benchmark_items):
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` int" for name in CLASHING_COLUMNS)]
    )
    pq.write_table(arrow_table(schema, docs), corpus_dir / "documents.parquet")
    pq.write_table(
        arrow_table("item_id bigint, text string", benchmark_items),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = random_text("item", 30)
    languages = ("north", "south")
    clean = [
        (n, random_text(n, 200, languages[n % 2]), languages[n % 2], "a")
        for n in range(40)
    ]
    clean += [(n, random_text(n, 200), None, None) for n in range(40, 50)]
    clean += [(None, random_text("long", 6_000), "north", None)]
    rejected = [
        (100, None, "north", "a"),
        (101, "", None, "a"),
        (102, "12 34", "south", None),
    ]
    duplicates = [
        clean[40],
        (103, clean[40][1], None, None),
        (104, replace_words(clean[41][1], 7), None, "a"),
    ]
    contaminated = [
        (105, f"{random_text('leak', 100)} {benchmark_text}", "north", None)
    ]
    corpus_dir = write_corpus(
        tmp_path,
        clean + rejected + duplicates + contaminated,
        [(1, benchmark_text), (2, None)],
    )

    index_df = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/tokens")
    stored_rows = rows(read_token_files(spark, f"{corpus_dir}/tokens"))
    assert rows(index_df.select("doc_id", "n_tokens")) == [
        (n, len(ids)) for n, ids in stored_rows
    ]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    word_counts = Counter()
    for doc_id, ids in stored_rows:
        [(_, text, _, source)] = [doc for doc in clean if doc[0] == doc_id]
        assert tokenizer.decode(ids[:-1]) == text
        word_counts[source] += len(text.split())
    assert word_counts["a"] == pytest.approx(16_000 / 3, abs=200)
    assert word_counts[None] > 8_000


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).count() == 0
