"""Exact edit-distance joins, measured in code points, that avoid a cross join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    left,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    when,
    xxhash64,
)

from intake_analytics.operators.joins import lookup

_BLOCK_LENGTH = 64


def edit_distance_join(
    texts_df: DataFrame,
    text_col: str,
    targets_df: DataFrame,
    target_col: str,
    max_edits: int,
) -> DataFrame:
    """Join texts to targets within ``max_edits`` edits and add the Levenshtein ``distance``.

    Each target is split into ``max_edits + 1`` segments. Any match must contain one of them
    unchanged near its original position, so only pairs that share such a segment are compared
    (Li et al., "Pass-Join", 2011). A pair appears once per shared segment.
    """
    segment_idx = col("_piece")
    target_len = col("_size")

    def extract_segment(column: str, shift: Column | int) -> Column:
        start, end = (
            floor(target_len * i / (max_edits + 1))
            for i in (segment_idx, segment_idx + 1)
        )
        return col(column).substr(
            (start + shift + 1).cast("int"), (end - start).cast("int")
        )

    segments_df = (
        targets_df.withColumn("_size", F.length(target_col))
        .withColumn("_piece", _explode_range(0, max_edits))
        .withColumn("_cut", extract_segment(target_col, 0))
    )
    # At least one unchanged segment has no more edits on each side than it has segments there.
    length_diff = F.length(text_col) - target_len
    segments_after = max_edits - segment_idx
    probes_df = (
        texts_df.withColumn(
            "_size",
            _explode_range(
                F.length(text_col) - max_edits, F.length(text_col) + max_edits
            ),
        )
        .withColumn("_piece", _explode_range(0, max_edits))
        .withColumn("_shift", _explode_range(-segment_idx, segment_idx))
        .filter(F.abs(length_diff - col("_shift")) <= segments_after)
        .withColumn("_cut", extract_segment(text_col, col("_shift")))
    )
    return (
        probes_df.join(lookup(segments_df), ["_size", "_piece", "_cut"])
        .withColumn("distance", levenshtein(text_col, target_col, max_edits))
        .filter(col("distance") >= 0)
        .drop("_size", "_piece", "_shift", "_cut")
    )


def single_edit_links(texts_df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Return edges between the keys of distinct texts so that all texts one edit apart are connected.

    Each text is indexed by itself and by every single-character deletion variant. A text equal to
    a variant is one insertion away. Texts that produce the same variant at the same position are
    one substitution apart, and are linked to their minimum key rather than pairwise.
    Long texts are processed in blocks, with the rest of the text represented by a hash.
    """
    text = col(text_col)
    start = col("_start")
    position = col("_position")

    def split_into_blocks(length: int) -> DataFrame:
        context_hash = xxhash64(left(text, start), substr(text, start + length + 1))
        starts = sequence(lit(0), F.length(text), lit(_BLOCK_LENGTH))
        return texts_df.withColumn("_start", explode(starts)).select(
            key_col,
            context_hash.alias("_around"),
            substr(text, start + 1, lit(length)).alias("_form"),
        )

    variant = col("_form")
    originals_df = split_into_blocks(_BLOCK_LENGTH).withColumn("_position", lit(0))
    deletions_df = (
        split_into_blocks(_BLOCK_LENGTH + 1)
        .filter(variant != "")
        .withColumn(
            "_position", _explode_range(1, least(F.length(variant), lit(_BLOCK_LENGTH)))
        )
        .withColumn("_form", overlay(variant, lit(""), position, 1))
    )
    # The number of texts sharing a variant is bounded by the alphabet size and the block length.
    variant_window = Window.partitionBy("_around", "_form")
    position_window = Window.partitionBy("_around", "_form", "_position")
    return (
        originals_df.union(deletions_df)
        .withColumn(
            "_intact", F.min(when(position == 0, col(key_col))).over(variant_window)
        )
        .withColumn("linked", coalesce("_intact", F.min(key_col).over(position_window)))
        .filter(col(key_col) != col("linked"))
        .select(key_col, "linked")
    )


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))
