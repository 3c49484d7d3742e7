"""Tests for template matching against dense vectors and licence inheritance in a file tree."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from intake_analytics.llm.licence_templates import RESERVED, TEMPLATES
from intake_analytics.llm.licences import UNRECOGNISED, match_templates, scan_licences
from intake_analytics.llm.tables import read_documents
from tests.compare import assert_same_rows
from tests.helpers import create_df
from tests.llm.corpora import (
    collect_ordered_by_id,
    create_corpus_df,
    generate_text,
    read_document_texts,
)

FILES_SCHEMA = "path string, text string"
MIT = f"Copyright (c) 2020 Example\n\n{TEMPLATES['MIT'][-1]}\n\nThe above notice shall be included."
BSD = "Copyright Example.\nAll rights reserved.\n" + TEMPLATES["BSD-3-Clause"][-1]
GPL_HEADER = """/*
 * Frobnicator is free software; you can redistribute it and/or modify it under the
 * terms of the GNU General Public Licence as published by the Free Software
 * Foundation; either version 2 of the Licence, or (at your option) any later version.
 */
int main() {}"""


def test_files_use_own_header_or_inherit_nearest_licence_file(spark):
    expected = [
        ("LICENSE", MIT, "MIT", "licence_file", "LICENSE"),
        ("main.c", None, "MIT", "inherited", "LICENSE"),
        ("lib/COPYING.txt", BSD, "BSD-3-Clause", "licence_file", "lib/COPYING.txt"),
        *[("lib/a/b/c.c", "", "BSD-3-Clause", "inherited", "lib/COPYING.txt")] * 2,
        (
            "./lib//d.c",
            "a driving licence",
            "BSD-3-Clause",
            "inherited",
            "lib/COPYING.txt",
        ),
        ("lib/a/gpl.c", GPL_HEADER, "GPL-2.0", "header", "lib/a/gpl.c"),
        ("lib/a/next.c", "", "BSD-3-Clause", "inherited", "lib/COPYING.txt"),
        ("library/license.py", "", "MIT", "inherited", "LICENSE"),
        (
            "two/LICENSE-A",
            "# SPDX-License-Identifier: ISC",
            "ISC",
            "licence_file",
            "two/LICENSE-A",
        ),
        ("two/LICENSE-B", MIT, "MIT", "licence_file", "two/LICENSE-B"),
        ("two/x", "", "ISC AND MIT", "inherited", "two/LICENSE-A"),
        ("own/LICENSE", "Ask us first.", UNRECOGNISED, "licence_file", "own/LICENSE"),
        ("own/x", "", UNRECOGNISED, "inherited", "own/LICENSE"),
        (
            "late",
            f"{generate_text(0, 20_000)}. Licensed under CC BY 4.0.",
            "CC-BY-4.0",
            "header",
            "late",
        ),
        (
            None,
            "Copyright 2020 Example. All rights reserved.",
            RESERVED,
            "header",
            None,
        ),
        (None, "plain", None, None, None),
    ]
    scanned_df = scan_licences(
        create_df(spark, [row[:2] for row in expected], FILES_SCHEMA)
    )
    assert_same_rows(scanned_df.drop("similarity").collect(), expected)


def test_detects_notices_without_licence_keyword(spark):
    expected = [
        ("LICENSE", MIT, "MIT"),
        ("a.txt", "CC BY-NC 4.0", "CC-BY-NC-4.0"),
        (
            "b.txt",
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
        ),
        (
            "c.txt",
            f"{generate_text(0, 50)}\n\nReleased under the GPLv3. {generate_text(1, 50)}",
            "GPL-3.0",
        ),
        ("art/LICENSE", "CC BY-SA 4.0", "CC-BY-SA-4.0"),
        ("art/logo.svg", "", "CC-BY-SA-4.0"),
        ("art/de.txt", "Wir kommen\nmit.", "CC-BY-SA-4.0"),
        ("art/tools/LICENSE", "MIT", "MIT"),
    ]
    scanned_df = scan_licences(
        create_df(spark, [row[:2] for row in expected], FILES_SCHEMA)
    )
    assert_same_rows(scanned_df.select("path", "text", "licence").collect(), expected)


def test_passage_prefilter_does_not_change_matches(spark, monkeypatch):
    tokenized_variants = [
        variant.split() for variants in TEMPLATES.values() for variant in variants
    ]
    excerpts = {
        " ".join(words[start : start + length])
        for words in tokenized_variants
        for start in range(0, len(words), 1 + len(words) // 12)
        for length in (1, 2, 3, 5, len(words) // 2)
    }
    docs_df = create_corpus_df(spark, sorted(excerpts))
    matches = set(
        match_templates(docs_df).withColumn("digest", F.hex("digest")).collect()
    )
    monkeypatch.setattr("intake_analytics.llm.licences._any_term", lambda terms: ".")
    assert matches == set(
        match_templates(docs_df).withColumn("digest", F.hex("digest")).collect()
    )
    assert len(matches) > 100


def test_similarities_match_dense_vector_reference(spark):
    templates = {
        "A": ["license to copy, copy again"],
        "B": ["no license to sell", "rights kept"],
    }
    wordings = {
        name: [*variants, f"SPDX-License-Identifier: {name}"]
        for name, variants in templates.items()
    }

    def count_terms(text):
        words = re.findall(r"\w+", text.lower())
        return Counter([*words, *map(" ".join, pairwise(words))])

    def compute_tfidf(text):
        weights = {}
        for term, count in count_terms(text).items():
            doc_freq = sum(
                any(term in count_terms(variant) for variant in variants)
                for variants in wordings.values()
            )
            weights[term] = (1 + math.log(count)) * math.log(4 / (doc_freq + 1))
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def find_best_match(text):
        cosines = [
            (
                sum(
                    weight * compute_tfidf(variant)[term]
                    for term, weight in compute_tfidf(text).items()
                ),
                name,
            )
            for name, variants in wordings.items()
            for variant in variants
        ]
        return max(cosines)[1], pytest.approx(max(cosines)[0], abs=1e-6)

    texts = ["a license to copy, copy, copy", "License to SELL", "some rights are kept"]
    files_df = create_corpus_df(spark, texts).withColumn("path", lit("x"))
    actual = collect_ordered_by_id(
        scan_licences(files_df, templates, min_similarity=0), "licence", "similarity"
    )
    assert actual == list(map(find_best_match, texts))


def test_recognises_all_sample_notices(spark, sample_dir):
    markers = {
        "MIT L": "MIT",
        "Apache L": "Apache-2.0",
        "GNU G": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    markers["rights reserved"] = RESERVED
    files_df = read_documents(spark, sample_dir).withColumn("path", col("source"))
    actual = collect_ordered_by_id(scan_licences(files_df), "licence")
    for text, licence in zip(read_document_texts(sample_dir), actual, strict=True):
        assert licence in (
            [name for marker, name in markers.items() if marker in text] or [None]
        )
    assert set(actual) == {None, *markers.values()}
