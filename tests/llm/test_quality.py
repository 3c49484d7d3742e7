"""Tests for document statistics against brute force and host filtering with Bayesian shrinkage."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from intake_analytics.llm import quality, queries
from tests.compare import fetch_sql_rows
from tests.helpers import create_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_ordered_by_id,
    create_corpus_df,
    make_document,
    generate_text,
)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_statistics(text):
    split_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = split_words(text or "")
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(windows)
    repeated_positions = {
        start + n
        for start, window in enumerate(windows)
        if counts[window] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a a a a a a",
        "é😀\xa0x\x0by\x1cz",
        "x\nx\r\nx\n\n\nx",
    ]
    texts += ["<#> |", "a b c d e f 1 2 a b c d e f 3 b c d e f"]
    actual = collect_ordered_by_id(
        quality.judge_documents(create_corpus_df(spark, texts)), *STATISTIC_COLUMNS
    )
    assert actual == [reference_statistics(text) for text in texts]


def test_sample_filtering_matches_quality_labels(spark, sample_dir):
    labels_query = f"""
        SELECT text, quality FROM '{sample_dir}/documents.parquet'
        LEFT JOIN '{sample_dir}/labels.parquet' USING (doc_id) ORDER BY doc_id"""
    actual = collect_ordered_by_id(
        queries.quality_verdicts(spark, sample_dir),
        *STATISTIC_COLUMNS,
        "base_failed",
        "kept",
    )
    for (text, is_good), row in zip(
        fetch_sql_rows(sample_dir, labels_query), actual, strict=True
    ):
        *statistics, base_failed, kept = row
        n_words, *_, n_repeat_words = statistics
        assert tuple(statistics) == reference_statistics(text)
        assert base_failed == (n_words < 10 or 100 * n_repeat_words > 20 * n_words)
        assert is_good is None or kept == (is_good and not base_failed)


def test_failed_rules_are_reported_by_name(spark):
    failures_by_text = {
        generate_text(0, 10): [],
        generate_text(1, 9): ["too_short"],
        f"{generate_text(2, 5)} {generate_text(3, 40)} {generate_text(2, 5)}": [],
        f"{generate_text(2, 5)} {generate_text(3, 39)} {generate_text(2, 5)}": [
            "repeated_words"
        ],
        generate_text(4, 20) + "###": ["symbols"],
        generate_text(5, 50) + "\nmenu" * 5: ["repeated_lines"],
        generate_text(6, 10) + "x" * 200: ["word_length"],
    }
    actual = collect_ordered_by_id(
        quality.judge_documents(create_corpus_df(spark, list(failures_by_text))),
        "failed_rules",
        "kept",
    )
    assert actual == [
        (failed_rules, not failed_rules) for failed_rules in failures_by_text.values()
    ]


def test_host_is_rejected_only_with_sufficient_evidence(spark):
    host_counts = {
        "spam": (90, 10),
        "unlucky": (3, 1),
        None: (90, 10),
        "hot": (30, 300),
    }
    host_counts |= {f"plain{number}": (number % 4, 20) for number in range(12)}
    rows = [
        make_document(0, text, source=host and f"https://www.{host}.example/{number}")
        for host, (n_bad, n_good) in host_counts.items()
        for number, text in enumerate(
            ["buy now"] * n_bad + [generate_text(host, 20)] * n_good
        )
    ]
    result_pdf = (
        quality.judge_documents(create_df(spark, rows, DOCUMENTS_SCHEMA))
        .toPandas()
        .fillna({"host": ""})
    )
    kept_counts = result_pdf.groupby("host").kept.sum()
    failure_rates = result_pdf.groupby("host").host_failure_rate.max()
    assert (
        kept_counts["spam.example"],
        kept_counts["unlucky.example"],
        kept_counts[""],
    ) == (0, 1, 10)
    assert kept_counts["hot.example"] == 300 and failure_rates[
        "hot.example"
    ] == pytest.approx(30 / 330, abs=0.002)
    assert (
        0.2 < failure_rates["unlucky.example"] < 0.6
        and 0.85 < failure_rates["spam.example"] < 0.9
    )


def test_recovers_beta_prior_from_small_hosts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 30, 20_000)
    failures = rng.binomial(sizes, rng.beta(4, 16, len(sizes)))
    counts_df = create_df(
        spark, list(zip(sizes, failures)), "host_documents long, host_failures long"
    )
    assert quality.fit_prior(counts_df) == pytest.approx((0.2, 20), rel=0.15)


def test_extracts_host_from_urls_and_labels(spark):
    expected_hosts = {
        "HTTP://me@WWW.A.example:80/x?y": "a.example",
        "src7": "src7",
        "": None,
        None: None,
    }
    origins_df = create_df(
        spark, [(origin,) for origin in expected_hosts], "origin string"
    )
    assert (
        dict(origins_df.select("origin", quality.extract_host(col("origin"))).collect())
        == expected_hosts
    )
