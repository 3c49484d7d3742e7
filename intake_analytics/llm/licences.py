"""Detect each file's licence from its own notice, falling back to the nearest licence file.

A notice can appear anywhere in a text, so every sentence, line and paragraph that could reach the
similarity threshold is compared with the templates, as is each run of licence-related paragraphs.
Scores are cosine similarities of sparse unigram and bigram TF-IDF vectors, computed with joins.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_union,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    ln,
    lower,
    max_by,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    upper,
    when,
    zip_with,
)

from intake_analytics.functions.columns import with_pushdown_barrier
from intake_analytics.llm.findings import bind_once
from intake_analytics.llm.licence_templates import RESERVED, TEMPLATES
from intake_analytics.llm.rows import (
    nested_literal,
    text_digest,
    unwrap_rows,
    wrap_rows,
)
from intake_analytics.llm.tables import frugal_disk
from intake_analytics.operators.joins import lookup
from intake_analytics.sources.scratch import materialize

MIN_SIMILARITY = 0.7
# SPDX value for a licence file whose terms are not recognised.
UNRECOGNISED = "NOASSERTION"
# Adjacent paragraphs containing these keywords are also compared as a single passage.
LICENCE_KEYWORDS = (
    "(?i)licen[cs]|copyright|rights|permission|public domain|redistribut|warrant|cc0"
)
LICENCE_FILE = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/]*|\.(?:txt|md|rst|lesser))?\z"
)

Templates = Mapping[str, Sequence[str]]


def scan_licences(
    files: DataFrame,
    templates: Templates = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add ``licence``, ``similarity``, ``basis`` and ``licence_path`` (the declaring file).

    ``files`` needs a slash-separated ``path`` and a ``text``. The basis is ``header`` for a file's
    own notice, ``licence_file`` if its name matches ``LICENCE_FILE``, and ``inherited`` if the
    licence comes from the nearest enclosing directory with licence files. Multiple licences in
    that directory are combined with ``AND``. Unrecognised terms are reported as ``NOASSERTION``
    and are also inherited, because they may forbid what a parent directory's licence allows.

    All four columns are null if no licence applies. A null path inherits nothing. A named licence
    takes precedence over "all rights reserved", and ties go to the identifier that sorts first.
    Duplicate rows get the same result.
    """
    with frugal_disk(files.sparkSession):
        matches = lookup(match_templates(files, templates, min_similarity))
    is_licence_file = col("path").rlike(LICENCE_FILE)
    declared_licence = coalesce("licence", when(is_licence_file, UNRECOGNISED))
    rows = (
        wrap_rows(
            files, "path", _directory(col("path")).alias("directory"), text_digest()
        )
        .join(matches, "digest", "left")
        .withColumn("licence", declared_licence)
    )
    directories = files.select(_directory(col("path")).alias("directory")).distinct()
    inherited = lookup(_inherit_licences(directories, rows.filter(is_licence_file)))

    basis = when(is_licence_file, "licence_file").otherwise("header").alias("basis")
    declared = struct("licence", "similarity", basis, col("path").alias("licence_path"))
    resolved = when(isnotnull("licence"), declared).otherwise(col("inherited"))
    rows = rows.join(inherited, "directory", "left").select(
        "row", resolved.alias("verdict")
    )
    rows = rows.select("row", "verdict.*")
    return unwrap_rows(rows, *rows.columns[1:])


def match_templates(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the best ``licence`` and its ``similarity`` for each matching text, by ``digest``.

    Passages are deduplicated across texts before scoring. A passage is skipped only if it cannot
    reach ``min_similarity``, or is a single word that spells an acronym but is not in upper case.
    """
    index = lookup(_build_template_index(docs.sparkSession, templates))
    prefilter = _any_term(_prefilter_terms(index, min_similarity))
    text = col("text")
    passage_id = unhex(sha2("passage", 256)).alias("passage_id")
    passages = materialize(
        docs.filter(_normalize_spelling(text).rlike(prefilter))
        .select(
            text_digest(),
            with_pushdown_barrier(_extract_passages(text, prefilter)).alias("passages"),
        )
        .select("digest", explode("passages").alias("passage"))
        .filter(~_is_homonym(col("passage"), templates))
        .select("digest", "passage", passage_id)
    )
    distinct = passages.drop("digest").dropDuplicates(["passage_id"])
    matches = _cosine_similarities(distinct, index, templates).filter(
        col("similarity") >= min_similarity
    )
    sort_key = struct(
        col("licence") == RESERVED, -col("similarity"), "licence", "similarity"
    )
    by_digest = passages.join(lookup(matches), "passage_id").groupBy("digest")
    return by_digest.agg(F.min(sort_key).alias("best")).select(
        "digest", "best.licence", "best.similarity"
    )


def _prefilter_terms(index: DataFrame, min_similarity: float) -> set[str]:
    """Return the prefilter terms: a passage needs at least one to reach ``min_similarity``.

    Cosine similarity is bounded by the norm of the template's unit vector restricted to the shared
    terms. Each template can therefore prune terms, short and common ones first, as long as their
    combined norm stays below the threshold.
    """
    vectors, selected_terms = defaultdict(list), set()
    for term, idf, postings in index.collect():
        for licence, template, weight in postings:
            vectors[licence, template].append((idf * len(term) ** 2, term, weight))
    for vector in vectors.values():
        pruned_norm = 0.0
        for _, term, weight in sorted(vector):
            # Similarities are rounded to six decimals before the threshold is applied.
            if math.hypot(pruned_norm, weight) < min_similarity - 1e-6:
                pruned_norm = math.hypot(pruned_norm, weight)
            else:
                selected_terms.add(term)
    return selected_terms


def _any_term(terms: set[str]) -> str:
    """Build a regex matching any of the terms, structured as a trie so that mismatches fail fast."""

    def build_trie_pattern(suffixes: Iterable[str], prev_char: str) -> str:
        branches = []
        for char, group in groupby(sorted(suffixes), lambda suffix: suffix[:1]):
            if char:
                char_pattern = r"[^\p{L}\p{N}]*+" if char == " " else re.escape(char)
                branches.append(
                    char_pattern
                    + build_trie_pattern((suffix[1:] for suffix in group), char)
                )
            else:
                branches.append(r"(?!\p{L})" if prev_char.isalpha() else "")
        return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"

    return r"(?<!\p{L})" + build_trie_pattern(terms, "") if terms else "(?!)"


def _is_homonym(passage: Column, templates: Templates) -> Column:
    """Check whether the passage is a lone acronym not in upper case, e.g. German "mit" vs "MIT"."""
    corpus = " ".join(
        text for licence, texts in templates.items() for text in (licence, *texts)
    )
    acronyms = sorted(set(re.findall(r"\b[A-Z]{2,}\b", corpus)))
    word = regexp_extract(passage, r"\A[^\p{L}\p{N}]*+(\p{L}++)[^\p{L}\p{N}]*+\z", 1)
    return upper(word).isin(acronyms) & (word != upper(word))


def _normalize_spelling(text: Column) -> Column:
    return replace(lower(text), lit("licence"), lit("license"))


def _extract_passages(text: Column, prefilter: str) -> Column:
    """Extract the paragraph runs, paragraphs, lines and sentences matching the ``prefilter`` regex.

    A line without letters or digits, such as a bare comment marker, ends a paragraph.
    """

    def matches_prefilter(passage: Column) -> Column:
        return _normalize_spelling(passage).rlike(prefilter)

    def split_and_filter(parts: Column, separator: str) -> Column:
        segments = flatten(transform(parts, lambda part: split(part, separator)))
        return F.filter(segments, matches_prefilter)

    def add_segments(passages: Column, separator: str) -> Column:
        return bind_once(
            passages,
            lambda parts: array_union(parts, split_and_filter(parts, separator)),
        )

    paragraphs = split(text, r"\n[^\p{L}\p{N}\n]*+\n")
    masked_arrays = (
        transform(paragraphs, lambda p: when(matches_prefilter(p), p).otherwise("\0")),
        transform(
            paragraphs, lambda p: when(p.rlike(LICENCE_KEYWORDS), p).otherwise("\0")
        ),
    )
    passages = split_and_filter(
        array(*(array_join(arr, "\n\n") for arr in masked_arrays)), r"\x00"
    )
    for separator in (r"\n\n", r"\n", r"\.\s+"):
        passages = add_segments(passages, separator)
    return passages


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Return one row per passage and ``term``, with the term's log-scaled ``frequency``."""

    def build_sorted_ngrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        bigrams = zip_with(
            words, next_words, lambda left, right: concat(left, lit(" "), right)
        )
        return sort_array(concat(words, array_compact(bigrams)))

    def count_runs(terms: Column) -> Column:
        def to_frequency(starts: Column, start: Column, run_index: Column) -> Column:
            run_length = coalesce(get(starts, run_index + 1), size(terms)) - start
            return struct(
                terms[start].alias("term"), (1 + ln(run_length)).alias("frequency")
            )

        def mark_run_start(term: Column, position: Column) -> Column:
            return when(~term.eqNullSafe(get(terms, position - 1)), position)

        return bind_once(
            array_compact(transform(terms, mark_run_start)),
            lambda starts: transform(
                starts, lambda start, i: to_frequency(starts, start, i)
            ),
        )

    normalized = _normalize_spelling(col("passage"))
    words = regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]++(?:\.[0-9]++)*+"), 0)
    return passages.select(
        *keys,
        inline_outer(bind_once(bind_once(words, build_sorted_ngrams), count_runs)),
    )


def _build_template_index(spark: SparkSession, templates: Templates) -> DataFrame:
    """Build an inverted index from ``term`` to IDF (``rarity``) and normalized template weights."""
    records = [
        {"licence": licence, "template": template_id, "passage": text}
        for licence, texts in templates.items()
        for template_id, text in enumerate(
            [*texts, f"SPDX-License-Identifier: {licence}"]
        )
    ]
    records_array = nested_literal(
        records, "array<struct<licence: string, template: int, passage: string>>"
    )
    terms = _term_frequencies(
        spark.range(1).select(inline(records_array)), "licence", "template"
    )
    term_idfs = terms.groupBy("term").agg(
        _idf(count_distinct("licence"), templates).alias("rarity")
    )
    weight = col("frequency") * col("rarity")
    weighted = terms.join(term_idfs, "term")
    norms = weighted.groupBy("licence", "template").agg(
        sqrt(F.sum(weight**2)).alias("length")
    )
    posting = struct(
        "licence", "template", (weight / col("length")).alias("unit_weight")
    )
    return (
        weighted.join(norms, ["licence", "template"])
        .groupBy("term", "rarity")
        .agg(collect_list(posting).alias("postings"))
    )


def _idf(licence_count: Column, templates: Templates) -> Column:
    return ln((len(templates) + 2) / (licence_count + 1))


def _cosine_similarities(
    passages: DataFrame, index: DataFrame, templates: Templates
) -> DataFrame:
    """Compute the cosine similarity of every passage and template pair that shares a term.

    Out-of-vocabulary terms get the maximum IDF. Each term also gets a posting with a null licence,
    so the same aggregation computes both the dot products and the passage's squared norm.
    """
    weight = col("frequency") * coalesce("rarity", _idf(lit(0), templates))
    postings = array_append("postings", lit(None))
    product = col("weight") * coalesce("unit_weight", "weight")
    is_norm_row = isnull("licence")
    dot_products = (
        _term_frequencies(passages, "passage_id")
        .join(index, "term", "left")
        .select("passage_id", weight.alias("weight"), inline_outer(postings))
        .groupBy("passage_id", "licence", "template")
        .agg(F.sum(product).alias("product"))
        .groupBy("passage_id")
        .agg(
            sqrt(F.max(when(is_norm_row, col("product")))).alias("length"),
            collect_list(when(~is_norm_row, struct("licence", "product"))).alias(
                "products"
            ),
        )
    )
    return dot_products.select("passage_id", "length", inline("products")).select(
        "passage_id",
        "licence",
        F.round(col("product") / col("length"), 6).alias("similarity"),
    )


def _directory(path: Column) -> Column:
    """Return the path up to its last slash, without repeated or leading slashes (empty at root)."""
    return regexp_extract(regexp_replace(path, r"(?<![^/])\.?/", ""), "(?s)^(.*/)?", 0)


def _inherit_licences(directories: DataFrame, licence_files: DataFrame) -> DataFrame:
    """Join each directory and its ancestors to the licence files, and keep the deepest match."""
    licences = array_join(sort_array(collect_set("licence")), " AND ")
    licensed_dirs = licence_files.groupBy(col("directory").alias("ancestor")).agg(
        struct(
            licences.alias("licence"),
            F.min("similarity").alias("similarity"),
            lit("inherited").alias("basis"),
            F.min("path").alias("licence_path"),
        ).alias("inherited")
    )
    depths = sequence(lit(0), regexp_count("directory", lit("/")))
    path_prefix = call_function("substring_index", "directory", lit("/"), "depth")
    ancestor = when(col("depth") > 0, concat(path_prefix, lit("/"))).otherwise("")
    return (
        directories.withColumn("depth", explode(depths))
        .withColumn("ancestor", ancestor)
        .join(lookup(licensed_dirs), "ancestor")
        .groupBy("directory")
        .agg(max_by("inherited", "depth").alias("inherited"))
    )
