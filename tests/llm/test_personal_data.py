"""Tests for the PII rules against reference regexes and the model on held-out sentences.

All addresses and numbers here are synthetic.
"""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col

from intake_analytics.llm import boosting, personal_data, queries
from intake_analytics.llm.personal_data import find_personal_data, redact_personal_data
from intake_analytics.llm.personal_examples import generate_labelled_sentences
from tests.helpers import create_df, get_physical_plan
from tests.llm.corpora import (
    collect_ordered_by_id,
    create_corpus_df,
    read_document_texts,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_findings(text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_rules_match_reference_regexes_on_random_texts(spark, detector):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "@",
        ".",
        "+",
        "+1 ",
        " ",
        "-",
        "_",
        "(",
        "1.2.",
        "256",
        "0007",
        "\x01",
    ]
    parts += [
        "😀",
        "4111111111111111",
        "4111 1111 1111 1111",
        "555 010",
        "x",
        "\n",
        "٣",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(400)]
    texts += [
        None,
        "a@b.c " * 5000,
        "1 " * 50_000,
        "a" * 100_000 + "@",
        "a@b" + ".c" * 50_000,
    ]
    actual = collect_ordered_by_id(
        find_personal_data(create_corpus_df(spark, texts), detector), "personal_data"
    )
    assert [[f[:3] for f in findings if f.by_rule] for findings in actual] == list(
        map(plain_findings, texts)
    )


def test_model_detects_pii_missed_by_rules_and_ignores_lookalikes(spark, detector):
    redactions = {
        "😀 Reach Ann at (415) 555-0134 today.": "😀 Reach Ann at [PHONE] today.",
        "Please call 4155550134.": "Please call [PHONE].",
        "ann [at] example [dot] org wrote": "[EMAIL] wrote",
        "seen from 2001:db8::8a2e and 192.0.2.7": "seen from [IP] and [IP]",
        "Her SSN is 000-12-3456.": "Her SSN is [SSN].",
        "room 1207 4111111111111111 paid": "room 1207 [CARD] paid",
        "192.0.2.7@example.org": "[EMAIL]",
    }
    negatives = [
        "Your order 4155550134 shipped on 2024-03-15 at 12:45:10.",
        "1 234 567 people",
        "",
    ]
    negatives += [
        "pi is 3.14159265",
        "commit 9fe4155550134ab07c",
        "use std::vector",
        None,
    ]
    docs_df = create_corpus_df(spark, [*redactions, *negatives])
    assert collect_ordered_by_id(redact_personal_data(docs_df, detector), "text") == [
        *redactions.values(),
        *negatives,
    ]


def test_precision_and_recall_on_held_out_sentences(spark, detector):
    held_out_df = generate_labelled_sentences(spark, 1500, seed=1).withColumnRenamed(
        "personal_data", "truth"
    )
    rows = find_personal_data(held_out_df, detector).collect()
    recall_hits = [
        any(f.start <= t.start < t.end <= f.end for f in r[2])
        for r in rows
        for t in r.truth
    ]
    precision_hits = [
        bool(row.truth)
        for row in rows
        for finding in row.personal_data
        if not finding.by_rule
    ]
    assert (
        np.mean(recall_hits) > 0.93
        and np.mean(precision_hits) > 0.95
        and len(precision_hits) > 300
    )


def test_trees_learn_feature_interaction_and_match_spark_expression(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (3000, 3)).astype(float)
    labels = ((features[:, 0] > 2) ^ (features[:, 1] > 6)) ^ (rng.random(3000) < 0.1)
    model = boosting.fit_trees(features[:2000], labels[:2000], count=15, depth=3)
    model = boosting.calibrate(model, features[2000:], labels[2000:])
    scores = model.probabilities(features[2000:])
    assert scores[scores > 0.5].mean() == pytest.approx(0.9, abs=0.03)
    features_df = create_df(
        spark, [(row,) for row in features[2000:].tolist()], "x array<double>"
    )
    assert np.allclose(
        features_df.select(model.probability(col("x"))).toPandas().squeeze(), scores
    )


def test_training_requires_labelled_candidates(spark):
    with pytest.raises(ValueError, match="too few"):
        personal_data.fit_detector(generate_labelled_sentences(spark, 0))


def test_sample_is_scanned_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = queries.personal_data_spans(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Exchange", get_physical_plan(result_df)
    )
    actual = collect_ordered_by_id(
        result_df, *(f"n_{kind}" for kind in REFERENCE_RULES), "base_sha256", "spans"
    )
    for text, (*counts, digest, spans) in zip(
        read_document_texts(sample_dir), actual, strict=True
    ):
        expected = [
            f"{kind}:{start}:{end}" for kind, start, end in plain_findings(text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in REFERENCE_RULES
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(spans.split(",")) and bool(spans) == bool(expected)
