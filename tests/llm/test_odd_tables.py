"""Every operator on nulls, huge and empty texts, repeats, clashing names and no rows at all."""

import pytest
from pyspark.sql.functions import lit

from intake_analytics.llm.credentials import find_secrets
from intake_analytics.llm.decontamination import find_contamination
from intake_analytics.llm.language import identify_languages, train_language_models
from intake_analytics.llm.licences import scan_licences
from intake_analytics.llm.near_duplicates import group_near_duplicates
from intake_analytics.llm.personal_data import find_personal_data
from intake_analytics.llm.pieces import encode_texts
from intake_analytics.llm.quality import judge_documents
from intake_analytics.llm.sharding import assign_shards
from intake_analytics.llm.substrings import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.helpers import create_df
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
)

# Each operator, and the clashing columns that it replaces with its own.
OVERWRITTEN_COLUMNS = {
    find_personal_data: set(),
    identify_languages: {"score"},
    encode_texts: {"n_tokens"},
    scan_licences: {"Licence"},
    judge_documents: {"host", "kept", "n_words"},
    group_near_duplicates: set(),
    assign_shards: {"shard"},
    remove_repeated_passages: {"n_words"},
    find_secrets: {"secrets"},
    find_contamination: {"n_words"},
}


@pytest.mark.parametrize(
    "operator", OVERWRITTEN_COLUMNS, ids=lambda operator: operator.__name__
)
def test_every_row_and_column_comes_back(spark, request, operator):
    def apply(docs):
        further_arguments = {
            find_personal_data: lambda: [request.getfixturevalue("detector")],
            identify_languages: lambda: [train_language_models(docs)],
            encode_texts: lambda: [request.getfixturevalue("codec")],
            assign_shards: lambda: [16],
            find_contamination: lambda: [
                create_df(spark, [(1, generate_text(1, 20))], BENCHMARK_SCHEMA)
            ],
        }
        return operator(docs, *further_arguments.get(operator, list)())

    extra = {name: lit(name) for name in (*CONFLICTING_COLUMN_NAMES, "path")}
    docs, nothing = (
        create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(extra)
        for rows in (make_edge_case_rows(), [])
    )
    result, empty = apply(docs), apply(nothing)
    rows = result.collect()
    assert_same_rows([row[:5] for row in rows], make_edge_case_rows())
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    for row in rows:
        assert {
            name for name in extra if row.asDict().get(name) != name
        } == OVERWRITTEN_COLUMNS[operator]
    assert empty.dtypes == result.dtypes and not empty.collect()
