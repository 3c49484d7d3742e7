"""Language identification using one Kneser-Ney character model per language.

Each text is assigned the language whose model has the lowest cross-entropy, in bits per character.
Held-out texts calibrate the confidence score and the cross-entropy threshold above which a text is
rejected as not being in any known language.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    count,
    isnotnull,
    least,
    lit,
    log,
    percentile,
    pmod,
    when,
    xxhash64,
)

from intake_analytics.llm.batches import chunk_slices, map_chunks, text_bytes
from intake_analytics.llm.kneser_ney import (
    CharacterModel,
    estimate,
    decode_lowercase,
    ngram_keys,
)
from intake_analytics.llm.rows import (
    nested_literal,
    fields,
    text_digest,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from intake_analytics.llm.stored_models import StoredModels
from intake_analytics.operators.joins import lookup
from intake_analytics.sources.scratch import materialize

UNDETERMINED = "und"
MAX_BROADCAST_NGRAMS = 1_000_000
REJECTION_RATE = 0.01
MIN_SCORE = 0.6
CALIBRATION_MODULUS = 10
# Candidates for temperature scaling, which corrects for correlated neighbouring characters.
INVERSE_TEMPERATURE_GRID = tuple(2.0**-power for power in range(11))

_COUNT_CHUNK_BYTES = 4 * 2**20

Models = dict[str, CharacterModel] | StoredModels


class LanguageModels(NamedTuple):
    """Per-language models, their inverse temperature (``sharpness``) and rejection thresholds."""

    models: Models
    sharpness: float
    max_bits: dict[str, float]


def train_language_models(
    labelled: DataFrame,
    max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
    rejection_rate: float = REJECTION_RATE,
) -> LanguageModels:
    """Train on all rows with a non-null ``lang`` and at least one letter in ``text``.

    No n-grams are pruned. Models with more than ``max_broadcast_ngrams`` in total stay in tables,
    so that limit bounds what is collected and sent to executors, not the model size. Calibration
    holds out a tenth of the texts and sets each language's threshold so that about
    ``rejection_rate`` of its texts exceed it; the final models use all texts.
    """
    is_held_out = pmod(xxhash64("text"), CALIBRATION_MODULUS) == 0
    texts = labelled.filter(isnotnull("lang") & _has_letter()).select(
        col("lang").cast("string"), is_held_out.alias("calibrates"), "text"
    )
    counts = materialize(
        texts.withColumn("text", text_bytes())
        .mapInArrow(
            _count_ngrams, "lang string, calibrates boolean, ngram long, count long"
        )
        .groupBy("lang", "ngram")
        .agg(
            F.sum("count").alias("overall"),
            F.sum(when(~col("calibrates"), col("count"))).alias("outside_calibration"),
        )
    )
    initial_models = _estimate_models(
        counts, "outside_calibration", max_broadcast_ngrams
    )
    inv_temp, max_bits = _calibrate(
        initial_models, texts.filter("calibrates"), rejection_rate
    )
    return LanguageModels(
        _estimate_models(counts, "overall", max_broadcast_ngrams), inv_temp, max_bits
    )


def identify_languages(
    docs: DataFrame, languages: LanguageModels, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, its ``bits_per_char`` and ``rejected``.

    Only ``text`` is read. A prediction is rejected if its score is below ``min_score`` or its
    cross-entropy exceeds the language's threshold. Ties are broken by language name. A text without
    a letter, or any text if there are no models, is labelled ``und`` with score 0 and rejected.
    """
    langs = _model_names(languages.models)
    is_identifiable = _has_letter() & lit(bool(langs))
    rows = _score_documents(docs, languages.models, is_identifiable.alias("is_known"))
    is_known = col("is_known")
    min_bits = array_min("bits")
    best_idx = array_position("bits", min_bits).cast("int") - 1
    threshold = nested_literal(
        [languages.max_bits.get(lang) for lang in langs], "array<double>"
    )[best_idx]
    score = 1 / _inverse_probability(min_bits, languages.sharpness)
    is_rejected = (score < min_score) | coalesce(min_bits > threshold, lit(False))
    output_cols = {
        "lang_pred": when(
            is_known, nested_literal(langs, "array<string>")[best_idx]
        ).otherwise(UNDETERMINED),
        "score": when(is_known, score).otherwise(0.0),
        "bits_per_char": when(is_known, min_bits),
        "rejected": when(is_known, is_rejected).otherwise(True),
    }
    return unwrap_rows(rows.withColumns(output_cols), *output_cols)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(["lang", "calibrates"], use_threads=False)
        groups = groups.aggregate([("text", "list")]).select(
            ["lang", "calibrates", "text_list"]
        )
        for lang, is_held_out, texts in zip(*groups.columns):
            for row_slice in chunk_slices(
                pc.binary_length(texts.values), _COUNT_CHUNK_BYTES
            ):
                keys = ngram_keys(decode_lowercase(texts.values[row_slice]))
                ngrams, counts = np.unique(keys, return_counts=True)
                labels = [
                    pa.repeat(label, len(ngrams)) for label in (lang, is_held_out)
                ]
                names = ["lang", "calibrates", "ngram", "count"]
                yield pa.record_batch([*labels, ngrams, counts], names=names)


def _estimate_models(
    counts: DataFrame, count_col: str, max_broadcast_ngrams: int
) -> Models:
    counts = counts.select("lang", "ngram", col(count_col).alias("count")).dropna()
    if counts.count() > max_broadcast_ngrams:
        return StoredModels.estimate(counts, max_broadcast_ngrams)
    counts_table, models = counts.toArrow(), {}
    for lang in sorted(counts_table["lang"].unique().to_pylist()):
        lang_counts = counts_table.filter(pc.field("lang") == lang)
        models[lang] = estimate(
            lang_counts["ngram"].to_numpy(), lang_counts["count"].to_numpy()
        )
    return models


def _model_names(models: Models) -> list[str]:
    return models.names if isinstance(models, StoredModels) else list(models)


def _score_documents(docs: DataFrame, models: Models, *extra_cols: Column) -> DataFrame:
    """Return the wrapped rows with ``extra_cols`` and each text's ``chars`` and ``bits``."""
    if isinstance(models, StoredModels):
        entropies = models.cross_entropies(docs)
        return wrap_rows(docs, *extra_cols, text_digest()).join(
            entropies, "digest", "left"
        )
    return wrap_rows(docs, *extra_cols, fields(_cross_entropies(models)))


def _cross_entropies(models: dict[str, CharacterModel]) -> Column:
    """Compute each text's length in ``chars`` and its ``bits`` per character under each model."""
    score_chunk = partial(_score_chunk, list(models.values()))
    return map_chunks(partial(map, score_chunk), "chars long, bits array<double>")


def _score_chunk(
    models: list[CharacterModel], chunk: pa.StructArray
) -> list[tuple[int, list]]:
    """Score a chunk of texts, looking up each distinct n-gram once per model."""
    texts = decode_lowercase(chunk.field("text"))
    lengths = np.array([len(text) for text in texts])
    non_empty = np.flatnonzero(lengths)
    starts = (np.cumsum(lengths) - lengths)[non_empty]
    ngrams = pc.dictionary_encode(pa.array(ngram_keys(texts)))
    unique_keys = ngrams.dictionary.to_numpy()
    indices = ngrams.indices.to_numpy().astype(np.intp)
    sort_indices = np.argsort(unique_keys)
    bits = np.zeros((len(texts), len(models)))
    surprisal = np.empty(len(unique_keys))
    for i, model in enumerate(models):
        surprisal[sort_indices] = model.bits(unique_keys[sort_indices])
        bits[non_empty, i] = (
            np.add.reduceat(surprisal[indices], starts) / lengths[non_empty]
        )
    return list(zip(lengths.tolist(), bits.tolist()))


def _inverse_probability(bits: Column, inv_temp: float) -> Column:
    """Return the reciprocal softmax probability of the language with cross-entropy ``bits``."""
    scale = inv_temp * col("chars")
    return aggregate(
        "bits",
        lit(0.0),
        lambda acc, other_bits: acc
        + F.pow(2.0, least(scale * (bits - other_bits), lit(64.0))),
    )


def _calibrate(
    models: Models, texts: DataFrame, rejection_rate: float
) -> tuple[float, dict[str, float]]:
    """Return the inverse temperature that minimises log loss, and the rejection thresholds.

    Thresholds are per language, in bits per character. A language with too few texts gets none.
    """
    langs = nested_literal(_model_names(models), "array<string>")
    label_bits = col("bits")[array_position(langs, col("lang")).cast("int") - 1]
    losses = [
        F.sum(log(_inverse_probability(label_bits, inv_temp)))
        for inv_temp in INVERSE_TEMPERATURE_GRID
    ]
    lang_stats = (
        _score_documents(
            texts.filter(array_contains(langs, col("lang"))), models, col("lang")
        )
        .groupBy("lang")
        .agg(
            count("*").alias("texts"),
            # Round to limit the number of distinct values the exact percentile holds in memory.
            percentile(ceil(label_bits * 100) / 100, 1 - rejection_rate).alias("limit"),
            array(*losses).alias("losses"),
        )
        .collect()
    )
    total_losses = [
        round(math.fsum(row.losses[i] for row in lang_stats), 6)
        for i in range(len(INVERSE_TEMPERATURE_GRID))
    ]
    thresholds = {
        row.lang: row.limit for row in lang_stats if row.texts * rejection_rate >= 0.5
    }
    return INVERSE_TEMPERATURE_GRID[int(np.argmin(total_losses))], thresholds
