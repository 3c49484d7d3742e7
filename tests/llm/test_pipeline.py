"""Tests for the pipeline on synthetic documents that each target one stage. The password is fake."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from intake_analytics.sources.scratch import materialize
from tests.helpers import create_df
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    collect_ordered_by_id,
    create_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture
def folder(spark, tmp_path):
    create_df(spark, [(1, generate_text("test", 30))], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, folder, codec):
    texts = [
        generate_text("original", 200) + " " + "#" * 30,
        generate_text("original", 200),
        generate_text("original", 200),
        apply_random_edits(generate_text("original", 200), 0, 2),
        f"{generate_text('quoting', 100)} {generate_text('test', 30)}",
        f"{generate_text('leaky', 50)} password=not-a-real-one-123",
        generate_text("clean", 50),
        None,
    ]
    create_corpus_df(spark, texts).write.parquet(f"{folder}/documents.parquet")
    expected_texts = {
        1: texts[1],
        5: f"{generate_text('leaky', 50)} [SECRET]",
        6: texts[6],
    }
    expected_token_ids = codec.encode(list(expected_texts.values())).to_pylist()
    result_df = corpus_pipeline.run(spark, folder)
    assert collect_ordered_by_id(
        result_df, "doc_id", "text", "n_chars", "token_ids", "round_trip"
    ) == [
        (doc_id, text, len(text), ids, True)
        for (doc_id, text), ids in zip(expected_texts.items(), expected_token_ids)
    ]


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        (name, row_count)
        for (name, _), row_count in zip(corpus_pipeline.STAGES, [7, 10, 13, 13, 13])
    ],
)
def test_stage_preserves_columns_on_edge_case_and_empty_input(
    spark, folder, name, rows_left
):
    extra_columns = {
        column: lit(column)
        for column in CONFLICTING_COLUMN_NAMES
        if column != "n_tokens"
    }
    for rows, expected_count in ((make_edge_case_rows(), rows_left), ([], 0)):
        docs_df = create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(extra_columns)
        result_df = materialize(
            dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
        )
        added_dtypes = (
            result_df.dtypes[len(docs_df.columns) :] if name == "sentencepiece" else []
        )
        assert result_df.dtypes == docs_df.dtypes + added_dtypes
        assert [row[5 : len(docs_df.columns)] for row in result_df.collect()] == [
            (*extra_columns,)
        ] * expected_count
