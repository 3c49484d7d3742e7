"""Tests for repeated passage removal against SQL and a brute-force sliding-window reference."""

import random

import numpy as np
import pytest

from intake_analytics.llm import queries, sql
from intake_analytics.llm.substrings import find_long_factors, remove_repeated_passages
from intake_analytics.llm.words import WindowHasher
from tests.compare import assert_same_rows
from tests.helpers import CLUSTER_LIKE_SETTINGS, create_df, settings
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_matches_corpus_sql,
    collect_ordered_by_id,
    create_corpus_df,
    make_document,
    generate_text,
)


def reference_deduplicated_words(doc_id, text, rows, width):
    def get_windows(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    earlier_texts = [
        other_text
        for other_id, other_text, *_ in rows
        if None not in (doc_id, other_id) and other_id < doc_id
    ]
    seen_windows = {
        window
        for other_text in earlier_texts
        for window in get_windows(other_text.split())
    }
    words = text.split()
    removed_positions = {
        i + n
        for i, window in enumerate(get_windows(words))
        if window in seen_windows
        for n in range(width)
    }
    return [word for i, word in enumerate(words) if i not in removed_positions]


@pytest.mark.parametrize(("width", "block_windows"), [(7, 5), (9, 512)])
def test_passage_removal_matches_brute_force_on_small_vocabulary(
    spark, width, block_windows
):
    rng = random.Random(width)
    doc_ids = [None, None, -5, *(rng.randrange(40) for _ in range(57))]
    rows = [
        make_document(doc_id, " ".join(rng.choices("abA", k=rng.randrange(90))))
        for doc_id in doc_ids
    ]
    rows += rows[5:8]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        actual = remove_repeated_passages(
            create_df(spark, rows, DOCUMENTS_SCHEMA), width, block_windows
        )
        actual = actual.collect()
    assert all(
        row.n_words - row.n_removed == len(row.kept_text.split()) for row in actual
    )
    assert_same_rows(
        [(row.doc_id, row.text, row.kept_text.split()) for row in actual],
        [
            (doc_id, text, reference_deduplicated_words(doc_id, text, rows, width))
            for doc_id, text, *_ in rows
        ],
    )


def test_keeps_first_occurrence_and_preserves_surrounding_whitespace(spark):
    passage = generate_text(0, 50)
    texts = [
        f"{passage} {passage}",
        f"Title\n\n{passage}\n\tend",
        passage.rpartition(" ")[0],
        None,
    ]
    actual = collect_ordered_by_id(
        remove_repeated_passages(create_corpus_df(spark, texts)),
        "kept_text",
        "duplicate_spans",
    )
    assert actual == [
        (texts[0], []),
        ("Title\n\n\n\tend", [(1, 51)]),
        (texts[2], []),
        (None, []),
    ]


def test_finds_overlapping_match_at_factor_boundary():
    words = b"a b c d e f".split()
    reference = b"a b c - a b c d - c d e".split()
    assert list(find_long_factors(words, reference, WindowHasher(3))) == [
        (0, 4),
        (2, 5),
    ]


def test_hash_collisions_do_not_produce_false_matches():
    class CollidingHasher(WindowHasher):
        def __call__(self, words):
            return np.zeros_like(super().__call__(words))

    words = b"x a b c y".split()
    reference = b"z z a b c z".split()
    assert list(find_long_factors(words, reference, CollidingHasher(3))) == [(1, 4)]


def test_sample_passages_match_sql(spark, sample_dir):
    passages_df = queries.repeated_passages(spark, sample_dir)
    assert_matches_corpus_sql(passages_df, sample_dir, sql.REPEATED_PASSAGES)
