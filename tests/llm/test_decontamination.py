"""Test benchmark overlap detection against reference SQL and on synthetic items."""

import pytest

from intake_analytics.llm import decontamination, queries, sql
from intake_analytics.llm.decontamination import OverlapConfig, WindowIndex
from intake_analytics.llm.words import WindowHasher
from tests.helpers import create_df
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    assert_matches_corpus_sql,
    collect_ordered_by_id,
    create_corpus_df,
    generate_text,
)

QUESTION = generate_text("question", 13)
UNNAMED = generate_text("unnamed", 13)
BENCHMARK_ITEMS = [
    (9, f"{QUESTION} or not"),
    (10, QUESTION),
    (10, QUESTION),
    (2, "Why, é?"),
]
BENCHMARK_ITEMS += [(None, UNNAMED), (3, None), (4, "?!")]
# Each case is (text, matched word count, matched item IDs, contaminated flag).
CASES = [
    (f"So: {QUESTION.upper().replace(' ', '_')}; or maybe", 14, ["10", "9"], True),
    (f"{QUESTION} {generate_text(0, 247)}", 13, ["10", "9"], True),
    (f"{QUESTION} {generate_text(0, 248)}", 13, ["10", "9"], False),
    (QUESTION.rpartition(" ")[0], 0, [], False),
    (f"why é, WHY É {UNNAMED} {QUESTION}", 28, ["10", "2", "9"], True),
    (UNNAMED, 13, [], True),
    ("?!", 0, [], False),
    (None, 0, [], False),
]


@pytest.fixture
def inputs(spark):
    return create_corpus_df(spark, [case[0] for case in CASES]), create_df(
        spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA
    )


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(broadcast_bytes=100)]
)
def test_matches_are_independent_of_broadcast_size(inputs, overlap):
    result_df = decontamination.find_contamination(*inputs, overlap)
    assert collect_ordered_by_id(result_df, "n_hit", "item_ids", "contaminated") == [
        case[1:] for case in CASES
    ]


def test_drop_contaminated_preserves_clean_documents(inputs):
    clean_texts = collect_ordered_by_id(
        decontamination.drop_contaminated(*inputs), "text"
    )
    assert clean_texts == [text for text, *_, contaminated in CASES if not contaminated]


def test_passage_removal_deletes_only_matched_words(inputs):
    texts = collect_ordered_by_id(
        decontamination.remove_benchmark_passages(*inputs), "text"
    )
    assert texts[0] == "So:  maybe" and texts[3:] == [
        CASES[3][0],
        ", WHY É ",
        "",
        "?!",
        None,
    ]


def test_empty_benchmark_produces_no_matches(inputs):
    docs, benchmark = inputs
    assert set(
        collect_ordered_by_id(
            decontamination.find_contamination(docs, benchmark.limit(0)), "n_hit"
        )
    ) == {0}


def test_window_repeated_in_corpus_and_benchmark_does_not_stall_scan(spark):
    items = [(0, "la " * 20_000), *((n, f"{'la ' * 13}{n}") for n in range(1, 3000))]
    docs = create_corpus_df(spark, ["la " * 200_000 + "end"])
    benchmark = create_df(spark, items, BENCHMARK_SCHEMA)
    result_df = decontamination.find_contamination(docs, benchmark)
    assert collect_ordered_by_id(result_df, "n_hit", "item_ids") == [
        (200_000, sorted(map(str, range(3000))))
    ]


def test_hash_collisions_do_not_count_as_matches(inputs):
    hasher = WindowHasher(13)
    words = QUESTION.encode().split()
    index = WindowIndex(*decontamination._broadcast_windows(inputs[1], hasher).value)
    assert list(index.occurrences(words, hasher)) == [([(0, 13)], {"9", "10"})]
    assert not list(index._replace(text=index.text.upper()).occurrences(words, hasher))


def test_sample_overlap_matches_sql(spark, sample_dir):
    overlap_df = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_corpus_sql(overlap_df, sample_dir, sql.BENCHMARK_OVERLAP)
