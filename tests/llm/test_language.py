"""Test Kneser-Ney smoothing against the textbook formula, and language ID on held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from intake_analytics.llm import kneser_ney, queries
from intake_analytics.llm.language import identify_languages, train_language_models
from intake_analytics.llm.tables import read_documents
from tests.helpers import create_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_ordered_by_id,
    create_corpus_df,
    make_document,
    generate_text,
)

# Syllables for each synthetic language.
LANGUAGES = {"aa": "ka lo mi ne su", "bb": "sch tz ung ei ka", "cc": "да не по ли ст"}


def train_ngram_model(texts):
    return kneser_ney.estimate(
        *np.unique(kneser_ney.ngram_keys(texts), return_counts=True)
    )


def extract_ngrams(text):
    return [("^^^" + text)[i : i + 4] for i in range(len(text))]


def reference_probability(ngram, counts):
    if not ngram:
        return 1 / kneser_ney.SYMBOLS
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (1 + list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_probabilities_match_reference_formula():
    train_texts = [generate_text(0, 60), "", "né"]
    unseen_text = generate_text(1, 8) + " xé"
    counts = Counter(ngram for text in train_texts for ngram in extract_ngrams(text))
    expected = [
        reference_probability(ngram, counts) for ngram in extract_ngrams(unseen_text)
    ]
    assert 2 ** -train_ngram_model(train_texts).bits(
        kneser_ney.ngram_keys([unseen_text])
    ) == pytest.approx(expected)


@pytest.mark.parametrize("context", ["kal", "xyz", "xa "])
def test_next_character_probabilities_sum_to_one(context):
    context_key = kneser_ney.ngram_keys([context + "a"])[-1] - ord("a")
    bits = train_ngram_model([generate_text(0, 200)]).bits(
        context_key + np.arange(1, kneser_ney.SYMBOLS + 1)
    )
    assert (2**-bits).sum() == pytest.approx(1)


def test_rejects_unknown_languages_and_marks_non_alphabetic_text_undetermined(spark):
    rows = [
        make_document(n, generate_text(n, 30, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(900)
    ]
    rows += [
        make_document(0, generate_text(0, 500, "xq qx"), None),
        make_document(0, "123", "dd"),
    ]
    language_models = train_language_models(create_df(spark, rows, DOCUMENTS_SCHEMA))
    assert (
        list(language_models.models)
        == list(language_models.max_bits)
        == list(LANGUAGES)
    )

    known_language_texts = [
        generate_text(-n, 30, syllables).upper()
        for syllables in LANGUAGES.values()
        for n in range(1, 41)
    ]
    docs = create_corpus_df(
        spark,
        [
            *known_language_texts,
            generate_text(0, 30, "xq qx wy"),
            "日本語",
            None,
            "",
            "12 + 3",
        ],
    )
    predictions = collect_ordered_by_id(
        identify_languages(docs, language_models), "lang_pred", "score", "rejected"
    )
    assert [lang for lang, *_ in predictions[:120]] == [
        lang for lang in LANGUAGES for _ in range(40)
    ]
    assert sum(rejected for *_, rejected in predictions[:120]) <= 6
    assert all(
        lang in LANGUAGES and rejected for lang, _, rejected in predictions[120:122]
    )
    assert predictions[122:] == [("und", 0.0, True)] * 3


def test_models_too_large_to_broadcast_use_all_ngram_counts(spark):
    train_texts = {
        lang: [generate_text(n, 20, syllables) for n in range(60)]
        for lang, syllables in LANGUAGES.items()
    }
    train_texts["bb"].append("日本語")
    rows = [
        make_document(0, text, lang)
        for lang, lang_texts in train_texts.items()
        for text in lang_texts
    ]
    labelled_df = create_df(spark, rows, DOCUMENTS_SCHEMA)
    stored_models, broadcast_models = (
        train_language_models(labelled_df, ngram_limit, 0.5)
        for ngram_limit in (90, 10**6)
    )
    assert stored_models.sharpness == broadcast_models.sharpness
    assert (
        stored_models.max_bits == pytest.approx(broadcast_models.max_bits)
        and len(stored_models.max_bits) == 3
    )

    texts = [generate_text(-1, 30, syllables) for syllables in LANGUAGES.values()] + [
        "日本語",
        "xq ka да",
    ] * 2
    predictions_df = identify_languages(
        create_corpus_df(spark, [None, "", "12", *texts]), stored_models
    )
    reference_models = {
        lang: train_ngram_model(lang_texts) for lang, lang_texts in train_texts.items()
    }
    expected = [(None, "und")] * 3
    for keys in (kneser_ney.ngram_keys([text]) for text in texts):
        bits, lang = min(
            (model.bits(keys).mean(), lang) for lang, model in reference_models.items()
        )
        expected.append((pytest.approx(bits, abs=1e-8), lang))
    assert (
        collect_ordered_by_id(predictions_df, "bits_per_char", "lang_pred") == expected
    )


@pytest.mark.parametrize("shipped_ngrams", [0, 90, 10**6])
def test_breaks_ties_alphabetically(spark, shipped_ngrams):
    rows = [
        make_document(0, generate_text(0, 300), lang) for lang in ("twin", "other twin")
    ]
    language_models = train_language_models(
        create_df(spark, rows, DOCUMENTS_SCHEMA), shipped_ngrams
    )
    predictions_df = identify_languages(
        create_corpus_df(spark, [generate_text(1, 20)]), language_models
    )
    assert collect_ordered_by_id(predictions_df, "lang_pred", "score", "rejected") == [
        ("other twin", 0.5, True)
    ]


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_documents(spark, sample_dir)
    labels = sorted(docs.select("doc_id", "lang").collect())
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id, _ in labels]
    predictions = collect_ordered_by_id(
        queries.language_predictions(spark, sample_dir),
        "held_out",
        "lang_pred",
        "score",
    )
    assert [row[0] for row in predictions] == held_out_mask and all(
        0 <= row[2] <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row[1] == label.lang for row, label in zip(predictions, labels) if row[0]]
        )
        > 0.98
    )

    is_held_out = col("doc_id").isin(
        [label.doc_id for label, held_out in zip(labels, held_out_mask) if held_out]
    )
    mislabelled_df = docs.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    rerun_predictions = collect_ordered_by_id(
        queries.language_predictions(spark, str(tmp_path)), "lang_pred", "score"
    )
    assert rerun_predictions == [row[1:] for row in predictions]
