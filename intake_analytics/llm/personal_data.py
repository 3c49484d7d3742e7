"""Detect and redact personal data (PII) using only column expressions.

Strict rules match well-formed e-mail addresses, IPv4 addresses, card numbers and international
phone numbers. High-recall patterns generate candidates for what the rules miss, such as national
phone numbers, obfuscated addresses or card numbers adjacent to other digits. Boosted trees score
each candidate on its format and context, and a per-kind threshold, calibrated for precision,
determines which are redacted.

Detection is row-local: there is no shuffle, and no Python runs on the executors.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    explode_outer,
    format_string,
    isnotnull,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from intake_analytics.functions.columns import with_pushdown_barrier
from intake_analytics.llm import boosting
from intake_analytics.llm.findings import (
    make_finding,
    bind_once,
    find_matches,
    redact,
    drop_redundant_findings,
)
from intake_analytics.llm.personal_examples import generate_labelled_sentences
from intake_analytics.llm.personal_formats import (
    CANDIDATE_PATTERNS,
    KINDS,
    RULES,
    features,
)
from intake_analytics.llm.rows import nested_literal, text_or_empty

MAX_CANDIDATES = 100_000
TARGET_PRECISION = 0.97
HOLDOUT_MODULUS = 4


class Detector(NamedTuple):
    """A calibrated boosted-tree model and the per-kind probability thresholds to exceed."""

    model: boosting.BoostedTrees
    thresholds: dict[str, float]

    def findings(self, text: Column) -> Column:
        """Return the rule-based findings plus any non-redundant candidates the model accepts."""
        thresholds = nested_literal(self.thresholds, "map<string, double>")

        def is_accepted(candidate: Column) -> Column:
            return (
                self.model.probability(features(candidate))
                > thresholds[candidate["kind"]]
            )

        def detect(bound_text: Column) -> Column:
            accepted = F.filter(find_candidates(bound_text), is_accepted)
            model_findings = transform(
                accepted,
                lambda match: make_finding(match["kind"], match, by_rule=False),
            )
            return drop_redundant_findings(
                concat(*map(partial(_rule_findings, bound_text), RULES), model_findings)
            )

        return bind_once(text, detect)


def fit_detector(
    labelled: DataFrame,
    precision: float = TARGET_PRECISION,
    max_candidates: int = MAX_CANDIDATES,
) -> Detector:
    """Train on rows of ``text`` and ``personal_data``, an array of ``(kind, start, end)`` spans.

    A candidate is positive if it exactly matches a labelled span. At most ``max_candidates`` are
    sampled by hash. Candidates from a quarter of the texts are held out to calibrate probabilities
    and tune each threshold to the target ``precision``. Kinds that cannot reach it use rules only.
    """
    candidate = col("candidate")
    is_positive = exists(
        "personal_data",
        lambda span: struct(span["kind"], span["start"], span["end"])
        == struct(candidate["kind"], candidate["start"], candidate["end"]),
    )
    sample = (
        labelled.select(
            with_pushdown_barrier(text_or_empty()).alias("text"), "personal_data"
        )
        .withColumn("candidate", explode_outer(find_candidates(col("text"))))
        .filter(isnotnull(candidate))
        .select(
            xxhash64("text", candidate).alias("draw"),
            pmod(xxhash64("text"), HOLDOUT_MODULUS) == 0,
            candidate["kind"],
            features(candidate),
            coalesce(is_positive, lit(False)),
        )
        .orderBy("draw")
        .take(max_candidates)
    )
    if len({is_holdout for _, is_holdout, *_ in sample}) < 2:
        raise ValueError(
            "too few of the labelled texts hold a candidate to train and calibrate"
        )
    _, is_holdout, kinds, feature_matrix, labels = map(np.array, zip(*sample))

    model = boosting.fit_trees(feature_matrix[~is_holdout], labels[~is_holdout])
    model = boosting.calibrate(model, feature_matrix[is_holdout], labels[is_holdout])
    scores = model.probabilities(feature_matrix)
    thresholds = {}
    for kind in KINDS:
        mask = is_holdout & (kinds == kind)
        thresholds[kind] = boosting.find_threshold(
            scores[mask], labels[mask], precision
        )
    return Detector(model, thresholds)


def find_personal_data(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """Add ``personal_data``: each finding's ``kind``, ``start``, ``end`` and ``by_rule``.

    Findings are sorted by start offset, then in ``RULES`` order, and may overlap. A text with no
    findings gets an empty array. If ``detector`` is omitted, one is trained on synthetic sentences.
    """
    return docs.withColumn("personal_data", _detect_personal_data(docs, detector))


def redact_personal_data(
    docs: DataFrame, detector: Detector | None = None
) -> DataFrame:
    """Replace each finding with a tag such as ``[EMAIL]``. Rows without findings are unchanged."""

    def format_tag(kind: Column) -> Column:
        return format_string("[%S]", kind)

    return docs.withColumn(
        "text", redact(col("text"), _detect_personal_data(docs, detector), format_tag)
    )


def find_candidates(text: Column) -> Column:
    """Return the matches of all candidate patterns, each tagged with its ``kind``."""

    def match_pattern(kind: str, pattern: str) -> Column:
        return transform(
            find_matches(text, pattern),
            lambda match: match.withField("kind", lit(kind)),
        )

    return concat(
        *(match_pattern(kind, pattern) for kind, pattern in CANDIDATE_PATTERNS)
    )


def _detect_personal_data(docs: DataFrame, detector: Detector | None) -> Column:
    detector = detector or fit_detector(generate_labelled_sentences(docs.sparkSession))
    return detector.findings(text_or_empty())


def _rule_findings(text: Column, kind: str) -> Column:
    pattern, is_valid = RULES[kind]
    valid_matches = F.filter(
        find_matches(text, pattern), lambda match: is_valid(match["value"])
    )
    return transform(
        valid_matches, lambda match: make_finding(lit(kind), match, by_rule=True)
    )
