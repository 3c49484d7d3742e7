"""Rule-based quality filtering of documents and their source hosts.

If most of a host's documents fail the rules, the rest were probably produced the same way and are
dropped too. Most hosts have too few documents for a reliable failure rate, so each rate is shrunk
towards a beta prior fitted across all hosts.

The texts are scanned twice, once for the host rates and once for the result, and never persisted.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    sqrt,
    var_samp,
    when,
)

from intake_analytics.llm.batches import map_texts
from intake_analytics.llm.rows import fields, unwrap_rows, wrap_rows
from intake_analytics.llm.words import WindowHasher
from intake_analytics.operators.joins import lookup

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = WindowHasher(5)
# Minimum and maximum effective sample size of the prior, in documents.
PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)

# ASCII whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_STATISTICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long,"
    " n_repeat_words long"
)


class QualityRules(NamedTuple):
    """Thresholds for document quality and for the failure rate of a host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5
    # Posterior standard deviations by which a host must exceed the threshold to be rejected.
    host_certainty: float = 3.0


class BetaPrior(NamedTuple):
    mean: float
    weight: float


def judge_documents(
    docs: DataFrame, origin: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text statistics, ``failed_rules``, host-level results and ``kept`` to each document.

    ``origin`` names a column of URLs or plain host labels. A document is kept if it passes every
    rule and its host is not rejected. Empty text fails ``too_short``. Documents with a null origin
    have no host and are evaluated on the rules alone. Duplicate rows each count towards their host.
    """
    evaluated_df = _evaluate_quality(docs, origin, rules)
    return unwrap_rows(evaluated_df, *evaluated_df.drop("row").columns)


def drop_low_quality(
    docs: DataFrame, origin: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return only the rows that ``judge_documents`` marks as ``kept``."""
    return unwrap_rows(_evaluate_quality(docs, origin, rules).filter("kept"))


def evaluate_hosts(
    docs: DataFrame, origin: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return per-host counts, the smoothed ``host_failure_rate`` and ``host_rejected``.

    Partial aggregation limits a skewed host to one row per task. Joins broadcast the result only
    if its measured size is small.
    """
    host_counts_df = lookup(
        _apply_rules(docs, origin, rules)
        .groupBy("host")
        .agg(
            count("*").alias("host_documents"),
            count_if(size("failed_rules") > 0).alias("host_failures"),
        )
        .filter(isnotnull("host"))
    )
    prior = fit_prior(host_counts_df)
    posterior_weight = col("host_documents") + prior.weight
    failure_rate = (col("host_failures") + prior.mean * prior.weight) / posterior_weight
    stddev = sqrt(failure_rate * (1 - failure_rate) / (posterior_weight + 1))
    is_rejected = (
        failure_rate - rules.host_certainty * stddev > rules.max_host_failure_rate
    )
    return host_counts_df.withColumns(
        {"host_failure_rate": failure_rate, "host_rejected": is_rejected}
    )


def fit_prior(host_counts_df: DataFrame) -> BetaPrior:
    """Fit a beta prior for the true host failure rates using the method of moments.

    Hosts are weighted equally so that a large one cannot dominate. Sampling variance is subtracted
    from the observed variance. If the spread cannot be estimated, the minimum weight is used.
    """
    failure_rate = col("host_failures") / col("host_documents")
    moments_df = host_counts_df.agg(
        avg(failure_rate), var_samp(failure_rate), avg(1 / col("host_documents"))
    )
    mean, variance, mean_inverse_count = moments_df.first()
    min_weight, max_weight = PRIOR_WEIGHT_BOUNDS
    if variance is None or mean_inverse_count == 1 or not 0 < mean < 1:
        return BetaPrior(mean or 0.0, min_weight)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
        1 - mean_inverse_count
    )
    return BetaPrior(
        mean, max(min_weight, 1 / max(correlation, 1 / (max_weight + 1)) - 1)
    )


def extract_host(origin: Column) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or plain label; null if missing."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return nullif(regexp_extract(lower(origin), pattern, 1), lit(""))


def _evaluate_quality(docs: DataFrame, origin: str, rules: QualityRules) -> DataFrame:
    joined_df = _apply_rules(docs, origin, rules).join(
        evaluate_hosts(docs, origin, rules), "host", "left"
    )
    is_rejected = coalesce("host_rejected", lit(False))
    passes_quality = (size("failed_rules") == 0) & ~is_rejected
    return joined_df.withColumns({"host_rejected": is_rejected, "kept": passes_quality})


def _apply_rules(docs: DataFrame, origin: str, rules: QualityRules) -> DataFrame:
    n_words = col("n_words")
    n_lines = col("n_lines")
    min_length, max_length = rules.mean_word_length
    violations = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "symbols": 100 * col("n_symbols") > rules.max_symbol_percent * n_words,
        "repeated_lines": 100 * col("n_dup_lines")
        > rules.max_dup_line_percent * n_lines,
        "word_length": ~col("word_chars").between(
            min_length * n_words, max_length * n_words
        ),
    }
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in violations.items()))
    )
    statistics = fields(map_texts(_compute_text_statistics, _STATISTICS_SCHEMA))
    wrapped_df = wrap_rows(docs, extract_host(col(origin)).alias("host"), statistics)
    return wrapped_df.withColumn("failed_rules", failed_rules)


def _compute_text_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _UNCOUNTED_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by n-grams that occur more than once in the text."""
    ngram_hashes = REPEAT_WINDOW(words)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    gaps = np.diff(np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes)))
    return int(np.minimum(gaps, REPEAT_WINDOW.width).sum()) + REPEAT_WINDOW.width
