"""Table-backed Kneser-Ney character models that are too large to fit in a single process.

Uses the same estimator as ``kneser_ney``, over all n-grams. Surprisals of the most frequent n-grams
are sent to tasks as sorted arrays, and the remaining n-grams are scored with joins. An n-gram is
the context or suffix of at most ``SYMBOLS`` + 1 others, which bounds a model's rows per key.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    rint,
    shiftright,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from intake_analytics.llm.batches import map_chunks
from intake_analytics.llm.kneser_ney import (
    ORDER,
    SYMBOL_BITS,
    SYMBOLS,
    decode_lowercase,
    ngram_keys,
)
from intake_analytics.llm.rows import fields, text_digest
from intake_analytics.llm.tables import frugal_disk
from intake_analytics.operators.joins import lookup
from intake_analytics.sources.scratch import materialize

# Round surprisals to fixed point at this scale so that sums do not depend on row order.
_FIXED_POINT_SCALE = 2.0**30


class StoredModels(NamedTuple):
    """Per-language ``ngram`` probabilities and ``context`` backoff weights for each ``length``.

    ``common_bits`` holds surprisals, with one row per language in ``names`` and one column per
    n-gram in ``common``.
    """

    names: list[str]
    discounted: DataFrame
    left_over: DataFrame
    common: np.ndarray
    common_bits: np.ndarray

    @classmethod
    def estimate(cls, counts: DataFrame, max_in_memory_ngrams: int) -> "StoredModels":
        """Fit the models from the ``count`` of each ``lang`` and highest-order ``ngram``."""
        with frugal_disk(counts.sparkSession):
            languages = sorted(
                lang for (lang,) in counts.select("lang").distinct().collect()
            )
            discounted, backoff = _weights(
                materialize(_add_continuation_counts(counts))
            )
            total_counts = counts.groupBy("ngram").agg(F.sum("count").alias("count"))
            top_ngrams = total_counts.orderBy(desc("count"), "ngram").limit(
                max_in_memory_ngrams // len(languages)
            )
            common = _compute_surprisals(
                materialize(top_ngrams), languages, discounted, backoff
            )
            common = materialize(common).toArrow().sort_by("ngram")
        bits = pc.list_flatten(common["bits"]).to_numpy().reshape(-1, len(languages))
        return cls(
            languages, discounted, backoff, common["ngram"].to_numpy(), bits.T.copy()
        )

    def cross_entropies(self, docs: DataFrame) -> DataFrame:
        """Return ``chars`` and each model's ``bits`` per character for every text ``digest``."""
        score_chunk = partial(_score_common_ngrams, self.common, self.common_bits)
        scores = map_chunks(
            partial(map, score_chunk),
            "chars long, bits array<double>, rare array<long>",
        )
        total_bits = array(*(F.sum(col("bits")[i]) for i in range(len(self.names))))
        bits_per_char = transform("bits", lambda bits: bits / greatest("chars", lit(1)))
        with frugal_disk(docs.sparkSession):
            texts = materialize(
                docs.select(text_digest(), fields(scores))
                .dropDuplicates(["digest"])
                .withColumn("text_id", monotonically_increasing_id())
            )
            rare_ngrams = texts.select("text_id", explode("rare").alias("ngram"))
            surprisals = materialize(
                _compute_surprisals(
                    rare_ngrams, self.names, self.discounted, self.left_over
                )
            )
            return lookup(
                rare_ngrams.join(surprisals.hint("merge"), "ngram")
                .select("text_id", "bits")
                .union(texts.select("text_id", "bits"))
                .groupBy("text_id")
                .agg(total_bits.alias("bits"))
                .join(texts.select("text_id", "digest", "chars"), "text_id")
                .select("digest", "chars", bits_per_char.alias("bits"))
            )


def _suffix(length: int) -> Column:
    return col("ngram").bitwiseAND((1 << SYMBOL_BITS * length) - 1)


def _context() -> Column:
    return shiftright("ngram", SYMBOL_BITS)


def _add_continuation_counts(counts: DataFrame) -> DataFrame:
    """Add continuation counts (distinct preceding characters) for every lower-order ``length``."""
    counts_by_order = []
    for length in range(ORDER, 0, -1):
        counts_by_order.append(counts.withColumn("length", lit(length)))
        counts = counts.groupBy("lang", _suffix(length - 1).alias("ngram")).count()
    return reduce(lambda acc, df: acc.unionByName(df), counts_by_order)


def _weights(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the discounted probability of each n-gram and the backoff weight of each context."""

    def materialize_weight_maps(
        df: DataFrame, key: str, weight: Column, output_col: str
    ) -> DataFrame:
        weights = map_from_entries(collect_list(struct("lang", weight)))
        return materialize(df.groupBy("length", key).agg(weights.alias(output_col)))

    count = col("count")
    discount = col("discount")
    n1, n2 = (count_if(count == frequency) + 1 for frequency in (1, 2))
    discounts = counts.groupBy("lang", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    counts = counts.join(lookup(discounts), ["lang", "length"]).withColumn(
        "context", _context()
    )
    context_keys = ("lang", "length", "context")
    ngrams = counts.withColumn(
        "total", F.sum(count).over(Window.partitionBy(*context_keys))
    )
    contexts = counts.groupBy(*context_keys, "discount").agg(
        (F.count("*") / F.sum(count)).alias("share")
    )
    return (
        materialize_weight_maps(
            ngrams, "ngram", (count - discount) / col("total"), "discounted"
        ),
        materialize_weight_maps(
            contexts, "context", discount * col("share"), "left_over"
        ),
    )


def _compute_surprisals(
    ngrams: DataFrame, languages: list[str], discounted: DataFrame, backoff: DataFrame
) -> DataFrame:
    """Compute each model's surprisal in ``bits`` for every distinct ``ngram``, seen or unseen."""

    def interpolate(lower_order_prob: Column, lang: Column) -> Column:
        backoff_weight = coalesce(try_element_at("left_over", lang), lit(1.0))
        return lower_order_prob * backoff_weight + zeroifnull(
            try_element_at("discounted", lang)
        )

    def compute_probabilities(query_ngrams: DataFrame, length: int) -> DataFrame:
        if length == 1:
            df = query_ngrams.withColumn("shorter", lit([1 / SYMBOLS] * len(languages)))
        else:
            suffixes = query_ngrams.select(
                _suffix(length - 1).alias("ngram")
            ).distinct()
            lower_order = compute_probabilities(suffixes, length - 1).toDF(
                "suffix", "shorter"
            )
            df = query_ngrams.withColumn("suffix", _suffix(length - 1))
            df = df.join(lower_order.hint("merge"), "suffix", "left")
        df = df.withColumn("context", _context())
        for weights, join_key in ((backoff, "context"), (discounted, "ngram")):
            order_weights = weights.filter(col("length") == length).drop("length")
            # Force a sort-merge join: these maps' on-disk size poorly predicts broadcast size.
            df = df.join(order_weights.hint("merge"), join_key, "left")
        probabilities = zip_with("shorter", lit(languages), interpolate)
        return df.select("ngram", probabilities.alias("chances"))

    bits = transform(
        "chances",
        lambda prob: rint(-log2(prob) * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE,
    )
    distinct_ngrams = ngrams.select("ngram").distinct()
    return compute_probabilities(distinct_ngrams, ORDER).select(
        "ngram", bits.alias("bits")
    )


def _score_common_ngrams(
    common: np.ndarray, common_bits: np.ndarray, chunk: pa.StructArray
) -> list:
    """Return each text's length, total surprisal of common n-grams, and unscored rare n-grams."""
    texts = decode_lowercase(chunk.field("text"))
    lengths = np.array([len(text) for text in texts])
    non_empty = np.flatnonzero(lengths)
    end_offsets = np.cumsum(lengths)
    keys = ngram_keys(texts)
    ngrams = pc.dictionary_encode(pa.array(keys))
    distinct_keys = ngrams.dictionary.to_numpy()
    inverse_indices = ngrams.indices.to_numpy().astype(np.intp)
    common_indices = common.searchsorted(distinct_keys)
    is_common = np.append(common, -1)[common_indices] == distinct_keys
    bits = np.zeros((len(texts), len(common_bits)))
    surprisals = np.zeros(len(distinct_keys))
    for model_index, model_bits in enumerate(common_bits):
        surprisals[is_common] = model_bits[common_indices[is_common]]
        bits[non_empty, model_index] = np.add.reduceat(
            surprisals[inverse_indices], (end_offsets - lengths)[non_empty]
        )
    rare_indices = np.flatnonzero(~is_common[inverse_indices])
    rare_by_text = np.split(
        keys[rare_indices], rare_indices.searchsorted(end_offsets[:-1])
    )
    return list(zip(lengths.tolist(), bits.tolist(), rare_by_text))
