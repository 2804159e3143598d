"""Tests for invariants shared by all corpus queries and for the five-stage corpus pipeline."""

import re
from collections import Counter
from random import Random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from kneepoint.execution import materialize
from kneepoint.llm import queries
from tests.llm.corpus import SCHEMAS, to_multiset, read_table_columns
from tests.support.compare import assert_same_rows

NATIVE_QUERIES = [
    queries.benchmark_decontamination,
    queries.source_mixing,
    queries.line_dedup,
    queries.secret_scan,
]
NON_NATIVE_QUERIES = [
    queries.embedding_dedup,
    queries.simhash_dedup,
    queries.token_output,
    queries.toxicity_scores,
    queries.html_extraction,
    queries.substring_dedup,
    queries.language_id,
    queries.lexical_search,
    queries.importance_resampling,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", NATIVE_QUERIES + NON_NATIVE_QUERIES)
def test_empty_input_returns_no_rows_and_plans_avoid_cross_joins(
    spark, corpus, monkeypatch, query
):
    dfs, original_write = [], DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, path: str) -> None:
        dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    dfs.append(query(spark, corpus()))
    assert dfs[-1].collect() == []
    plans = "".join(df._jdf.queryExecution().sparkPlan().toString() for df in dfs)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plans)
    assert query not in NATIVE_QUERIES or not re.search(
        "Python|Arrow|Pandas|RDD", plans
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.embedding_dedup, queries.EMBEDDING_GROUPS_SQL),
        (queries.substring_dedup, queries.SUBSTRING_REMOVAL_SQL),
        (queries.lexical_search, queries.RANKED_SEARCH_SQL),
    ],
    ids=["embeddings", "substrings", "search"],
)
def test_query_matches_reference_sql(spark, corpus, lab, query, statement):
    vectors = read_table_columns(lab, "embeddings", "vec_id", "embedding", "label")
    vectors += [
        (step * 1000 + vec_id, [vector[0] + 0.15 * step, *vector[1:]], label)
        for vec_id, vector, label in vectors[:50]
        for step in (1, 2, 4)
    ]
    corpus_dir = corpus(
        embeddings=vectors,
        documents=read_table_columns(lab, "documents", "doc_id", "text"),
        benchmark=read_table_columns(lab, "benchmark", "item_id", "text"),
    )
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        assert_same_rows(query(spark, corpus_dir), pa.table(connection.sql(statement)))


def test_each_pipeline_stage_takes_effect(spark, corpus, lab):
    rows = read_table_columns(lab, "documents", "doc_id", "text", "lang", "source")
    items = read_table_columns(lab, "benchmark", "item_id", "text")
    longest_text = max((row[1] for row in rows), key=len)
    injected_docs = {
        1001: None,
        1002: "4 + 4",
        1003: longest_text + " more",
        1004: "See " + items[0][1],
    }
    words = [word for row in rows if row[2] == rows[0][2] for word in row[1].split()]
    rows.append((1000, " ".join(Random(0).choices(words, k=100_000)), None, None))
    corpus_dir = corpus(
        documents=[*rows, rows[0], *injected_docs.items()], benchmark=items
    )
    docs = queries.read_corpus_table(spark, corpus_dir, "documents")
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    language_filtered, deduplicated, decontaminated, mixed, written = (
        ids_by_stage.values()
    )
    assert set(language_filtered) == {row[0] for row in rows} | {1003, 1004}
    assert set(deduplicated) & set(injected_docs) == {1004}
    assert set(deduplicated.values()) == {1}
    assert 1004 not in decontaminated
    assert 1000 in decontaminated
    assert len(decontaminated) > 0.75 * len(rows)
    assert set(mixed) <= set(decontaminated) <= set(deduplicated)
    assert set(mixed.values()) == {1, 2}
    assert written == mixed
    assert to_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_multiset(docs)
