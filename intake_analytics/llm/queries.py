"""Queries that run each operator on a dataset's ``documents`` table, one output row per document.

Large outputs are reported as hashes so that runs are cheap to compare.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from intake_analytics.llm.credentials import RULE_KINDS, find_secrets
from intake_analytics.llm.decontamination import find_contamination
from intake_analytics.llm.language import identify_languages, train_language_models
from intake_analytics.llm.near_duplicates import group_near_duplicates
from intake_analytics.llm.personal_data import find_personal_data
from intake_analytics.llm.personal_formats import RULES
from intake_analytics.llm.pieces import encode_texts, load_codec
from intake_analytics.llm.quality import judge_documents
from intake_analytics.llm.rows import text_or_empty
from intake_analytics.llm.sharding import write_shards
from intake_analytics.llm.substrings import remove_repeated_passages
from intake_analytics.llm.tables import read_benchmark, read_documents
from intake_analytics.sources.scratch import create_scratch_folder

SHARDS = 16


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans and the match counts for the strict rules."""
    findings_df = find_personal_data(read_documents(spark, sf_dir))
    return findings_df.select(
        "doc_id", *_summarize_findings(col("personal_data"), RULES)
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_documents(spark, sf_dir).withColumn("held_out", is_held_out)
    predictions_df = identify_languages(
        docs, train_language_models(docs.filter(~col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_char", "rejected"
    )


def sentencepiece_tokens(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids with ``sentencepiece`` parity and round-trip checks."""
    encoded_df = encode_texts(
        read_documents(spark, sf_dir), load_codec(spark, model_path), verify=True
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "parity", "round_trip")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, failed rules, and whether it and its host pass."""
    base_rules = lit(["too_short", "repeated_words"])
    return judge_documents(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count at a Jaccard threshold of 0.8."""
    groups_df = group_near_duplicates(read_documents(spark, sf_dir))
    return groups_df.select("doc_id", "n_shingles", "component_id", "n_links")


def training_shards(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 16 shards stratified by source and return a manifest of the written rows.

    Without ``output_dir``, the files only last for the lifetime of the application. ``size`` is the
    text length in bytes plus one separator. Shards are balanced by row count, so adding one
    requires a full reshard and ``grown_shard`` is null.
    """
    output_dir = output_dir or f"{create_scratch_folder(spark, 'training')}/shards"
    return write_shards(read_documents(spark, sf_dir), output_dir, SHARDS).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a result hash."""
    deduplicated_text = coalesce("kept_text", lit(""))
    normalized_text = trim(
        regexp_replace(deduplicated_text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_documents(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans and the match counts for the fixed rules."""
    findings_df = find_secrets(read_documents(spark, sf_dir))
    return findings_df.select(
        "doc_id", *_summarize_findings(col("secrets"), RULE_KINDS)
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and whether it is contaminated."""
    overlap_df = find_contamination(
        read_documents(spark, sf_dir), read_benchmark(spark, sf_dir)
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def _summarize_findings(findings: Column, rule_kinds: Iterable[str]) -> list[Column]:
    """Return counts and a hash of rule-based findings, then all findings as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return size(
            F.filter(rule_findings, lambda finding: finding["kind"] == kind)
        ).cast("long")

    rule_findings = F.filter(findings, lambda finding: finding["by_rule"])
    return [
        *(count_findings(kind).alias(f"n_{kind}") for kind in rule_kinds),
        _sha256(format_spans(rule_findings)).alias("base_sha256"),
        format_spans(findings).alias("spans"),
    ]


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
