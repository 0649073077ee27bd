"""Test the report queries and corpus pipeline on sample tables, edge-case rows and empty tables."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import pytest

import corpus_pipeline
from roadpulse.llm import queries, queries_sql
from roadpulse.sources.scratch import materialize
from roadpulse.sources.tables import create_small_df, table_path
from tests.llm.corpus import (
    sorted_rows,
    corpus,
    replace_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, list_scratch_tables

PER_DOCUMENT_QUERIES = [
    queries.language_model_scores,
    queries.near_duplicate_components,
    queries.exact_duplicate_groups,
    queries.token_digests,
    queries.source_mix,
    queries.quality_scores,
    queries.byte_balanced_shards,
    queries.quality_verdicts,
]


def write_tables(spark, data_dir, documents, labels=()):
    with_conflicting_columns(corpus(spark, documents)).write.parquet(
        table_path(data_dir, "documents")
    )
    labels = create_small_df(spark, labels, "doc_id bigint, quality int")
    with_conflicting_columns(labels).write.parquet(table_path(data_dir, "labels"))
    return str(data_dir)


@pytest.fixture(scope="module", params=[edge_case_rows(), []], ids=["odd", "empty"])
def unusual(spark, tmp_path_factory, request):
    labels = [(1, 1), (1, 1), (2, 0), (3, None), (None, 0)] if request.param else []
    return request.param, write_tables(
        spark, tmp_path_factory.mktemp("corpus"), request.param, labels
    )


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_query_returns_one_row_per_input_row(spark, unusual, query):
    rows, data_dir = unusual
    assert sorted_rows(
        (row.doc_id,) for row in query(spark, data_dir).collect()
    ) == sorted_rows(row[:1] for row in rows)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["exact", "near"],
)
def test_duplicate_queries_match_reference_sql(spark, larger_sample_dir, query, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(larger_sample_dir, "documents")).create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, larger_sample_dir), conn.sql(sql).to_arrow_table()
        )


def test_token_digests_match_sentencepiece(spark, sample_dir):
    processor = queries.load_tokenizer(spark).processor()
    expected = []
    for row in queries.read_documents(spark, sample_dir).collect():
        ids = processor.encode(row.text, add_eos=True)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), processor.decode(ids))
        )
        expected.append((row.doc_id, len(ids), *digests, len(row.text.encode())))
    assert sorted_rows(queries.token_digests(spark, sample_dir)) == sorted_rows(
        expected
    )


def test_classifier_matches_held_out_labels(spark, larger_sample_dir):
    labels_df = queries.read_quality_labels(spark, larger_sample_dir)
    scored_rows = (
        queries.quality_scores(spark, larger_sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    is_correct = [row.predicted == row.label for row in scored_rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    clean = [(n, generate_text(n, 100), "ab"[n % 2]) for n in range(40)]
    # Synthetic low-quality documents, then exact and near duplicates of clean documents.
    low_quality = [
        (100 + n, generate_text(100 + n, 60).replace(" ", "$$$ "), "a")
        for n in range(20)
    ]
    exact_dups = [(200, clean[0][1].replace(" ", "  "), "a")]
    near_dups = [(300, replace_words(clean[1][1], [50], "x"), "b")]
    labels = [(n, 1) for n in range(20)] + [(100 + n, 0) for n in range(10)]
    data_dir = write_tables(
        spark, tmp_path, clean + low_quality + exact_dups + near_dups, labels
    )

    docs_df = original_df = queries.read_documents(spark, data_dir)
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [clean + exact_dups + near_dups, clean + near_dups, clean],
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == original_df.dtypes and sorted_rows(
            docs_df.select("doc_id", "text", "source")
        ) == sorted_rows(expected)
    mixed_df = corpus_pipeline.mix(spark, docs_df, data_dir)
    assert sorted_rows(mixed_df.groupBy("source").count()) == [("a", 40), ("b", 20)]

    processor = queries.load_tokenizer(spark).processor()
    initial_table_count = len(list_scratch_tables(spark))
    expected = sorted_rows(
        (row.doc_id, processor.encode(row.text, add_eos=True))
        for row in mixed_df.collect()
    )
    assert (
        sorted_rows(corpus_pipeline.run(spark, data_dir).select("doc_id", "ids"))
        == expected
    )
    assert len(list_scratch_tables(spark)) == initial_table_count + 1


def test_pipeline_handles_edge_case_and_empty_tables(spark, unusual):
    rows, data_dir = unusual
    assert {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()} == (
        {1, 8, -4, None} if rows else set()
    )
