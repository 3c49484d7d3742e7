"""Test secret detection rules against reference regexes, and inferred formats on unseen tokens.

All keys and passwords are fake; most come from a seeded random generator.
"""

import math
import random
import re
import string
from hashlib import sha256

import pytest

from intake_analytics.llm import automata, credentials, queries
from tests.helpers import create_df
from tests.llm.corpora import (
    collect_ordered_by_id,
    create_corpus_df,
    generate_text,
    read_document_texts,
)

BASE62 = string.ascii_letters + string.digits
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 12),
    "access": ("AKIA[A-Z0-9]+", 18),
    "hex": ("[0-9a-f]+", 16),
}


def plain_findings(text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[match.lastindex or 0]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def tokens(prefix, count, seed, alphabet=BASE62, length=24):
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_rules_match_reference_regexes_on_random_texts(spark):
    rng = random.Random(0)
    parts = [
        "Token",
        "api_KEY",
        "ſecret",
        "passwd=",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "Q7Q7Q7Q",
        ".",
    ]
    parts += ["0123abcd", "f", "😀", "\n"]
    texts = [
        None,
        *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)),
    ]
    actual = collect_ordered_by_id(
        credentials.find_secrets(create_corpus_df(spark, texts)), "secrets"
    )
    assert [[f[:3] for f in findings if f.by_rule] for findings in actual] == list(
        map(plain_findings, texts)
    )


def test_state_merging_preserves_prefix_and_collapses_random_suffix():
    automaton = automata.infer_format(tokens("zq_", 500, "train"))
    assert len(automaton.successors) <= 10
    for state_log_probs in automaton.log_probabilities:
        assert math.fsum(map(math.exp, state_log_probs)) == pytest.approx(1)

    def log_likelihood_ratio(token):
        symbols = automata.encode_symbols(token)
        return automaton.log_likelihood(symbols) - automata.uniform_log_likelihood(
            symbols
        )

    assert min(map(log_likelihood_ratio, tokens("zq_", 200, "unseen"))) > 10
    assert (
        max(
            map(
                log_likelihood_ratio,
                tokens("", 200, "other") + tokens("qz_", 200, "swapped"),
            )
        )
        < 5
    )


def test_learns_formats_from_corpus_labels_and_public_lists(spark):
    train_texts = [
        f"{generate_text(key, 30)} token = '{key}'"
        for key in tokens("acme_k1_", 150, "seen")
    ]
    train_texts += [
        f"password={generate_text(n, 4).replace(' ', '')}" for n in range(20)
    ]
    train_texts += [generate_text(n, 4).replace(" ", "") for n in range(20, 200)]
    keys = [*tokens("PX-LIVE-", 200, "labelled", string.digits + "ABCDEF"), None, "é"]
    labelled_df = create_df(
        spark, [("px", key) for key in keys], "kind string, value string"
    )
    scanner = credentials.learn_formats(
        create_corpus_df(spark, train_texts), labelled_df
    )

    def classify(candidates):
        return [scanner.kind_of(candidate) for candidate in candidates]

    assert set(classify(tokens("acme_k1_", 200, "bare"))) == {"assign"}
    assert set(classify(tokens("PX-LIVE-", 200, "new", string.digits + "ABCDEF"))) == {
        "px"
    }
    for kind, (prefix, alphabet, length) in credentials.PUBLIC_FORMATS.items():
        assert (
            classify(tokens(prefix, 200, kind, alphabet, length)).count(kind) >= 190
        ), kind
    non_secrets = [
        generate_text(n, 5).replace(" ", "") for n in range(200, 400)
    ] + tokens("", 200, "random")
    non_secrets += [
        "INTERNATIONALIZATION",
        "docs/user-guide/index.html",
        "get_default_timeout_ms",
    ]
    assert set(classify(non_secrets)) == {None}


@pytest.mark.parametrize("length", [12, 15, 401, 1500])
def test_learns_short_and_long_formats_and_detects_them_outside_assignments(
    spark, length
):
    *train_keys, standalone_key, url_key = tokens(
        "acme_k1_", 152, "seen", length=length - 8
    )
    texts = [
        f"use {standalone_key}.",
        f"see example.org/{url_key} now",
        *(f"token={key}" for key in train_keys),
    ]
    redacted = collect_ordered_by_id(
        credentials.redact_secrets(create_corpus_df(spark, texts)), "text"
    )
    assert redacted[:2] == ["use [SECRET].", "see example.org/[SECRET] now"]


def test_redaction_masks_overlapping_findings_once(spark):
    (github_token,) = tokens("ghp_", 1, "bare", length=36)
    texts = [
        f"é password={'ab12' * 5} ok",
        f"see https://example.org/{github_token}.",
        "plain",
        "",
        None,
    ]
    redacted = collect_ordered_by_id(
        credentials.redact_secrets(create_corpus_df(spark, texts)), "text"
    )
    assert redacted == [
        "é [SECRET] ok",
        "see https://example.org/[SECRET].",
        "plain",
        "",
        None,
    ]


def test_long_runs_of_dots_do_not_stall_scan_or_hide_secrets(spark):
    dots, key = "." * 1_000_000, "ab12" * 5
    texts = [dots, f"{key}{dots} {dots}", f"{dots} token={key}"]
    actual = collect_ordered_by_id(
        credentials.find_secrets(create_corpus_df(spark, texts)), "secrets"
    )
    assert [[finding[:3] for finding in findings] for findings in actual] == list(
        map(plain_findings, texts)
    )


def test_detects_sample_secrets_without_false_positives(spark, sample_dir):
    result_df = queries.secret_spans(spark, sample_dir)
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
        assert spans == ",".join(expected)
