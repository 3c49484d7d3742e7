"""Approximate nearest neighbours by cosine similarity, in time linear in the number of vectors.

Vectors are sorted by a weighted MinHash signature, which clusters those with the same dominant
items, and then compared exactly within small blocks of that order. Using several signatures
improves recall. Blocks have a fixed size, so popular items do not cause skew.

Quality is estimated by comparing a sample of probe vectors with all vectors. More signatures are
added until the probes' approximate neighbours are nearly as similar as their exact ones.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    log1p,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from intake_analytics.functions.draws import to_unit_interval
from intake_analytics.sources.scratch import materialize

STRETCH = 256
_NUM_PROBES = 256
_INITIAL_SIGNATURES = 4
_SIGNATURE_ITEMS = 4
# Cubing biases the signature towards the highest-weight items, which dominate cosine similarity.
_WEIGHT_POWER = 3
_MATCH_SCHEMA = "key string, neighbor_id string, similarity double"

Matcher = Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch]


class NeighbourQualityError(RuntimeError):
    """Raised when the search stops improving before it reaches the minimum quality."""


def nearest_neighbours(
    entries_df: DataFrame,
    key: str,
    k: int,
    target_quality: float = 0.94,
    min_quality: float = 0.9,
) -> DataFrame:
    """Return up to ``k`` neighbours per key, each with its exact, positive cosine ``similarity``.

    ``entries_df`` holds sparse vectors as rows of a string ``key``, an integer ``item`` and a positive
    ``weight``. The signature count doubles until the probes' total similarity reaches
    ``target_quality`` of the exact total or stops improving. The search fails below ``min_quality``.
    """
    vectors_df = materialize(
        entries_df.groupBy(col(key).alias("key")).agg(
            collect_list(struct("item", "weight")).alias("cells")
        )
    )
    probes = vectors_df.orderBy(xxhash64("key")).limit(_NUM_PROBES).toArrow()
    is_probe = col("key").isin(probes["key"].to_pylist())
    match = _make_matcher(k)
    exact_score = _total_similarity(
        _top_k_matches(_match_probes(vectors_df, probes, match), k)
    )

    seeds = range(_INITIAL_SIGNATURES)
    previous_score = -1.0
    top_k_df = materialize(
        _top_k_matches(_match_by_signature(vectors_df, seeds, match), k)
    )
    while (
        previous_score
        < (score := _total_similarity(top_k_df.filter(is_probe)))
        < target_quality * exact_score
    ):
        seeds = range(seeds.stop, 2 * seeds.stop)
        previous_score = score
        matches_df = _match_by_signature(vectors_df, seeds, match)
        top_k_df = materialize(
            _top_k_matches(matches_df.union(top_k_df.select(matches_df.columns)), k)
        )
    if score < min_quality * exact_score:
        raise NeighbourQualityError(
            f"Neighbours reach {score / exact_score:.0%} of the best"
        )
    return top_k_df.withColumnRenamed("key", key)


def _match_probes(vectors_df: DataFrame, probes: pa.Table, match: Matcher) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _NUM_PROBES):
                candidates = batch.slice(start, _NUM_PROBES)
                yield from (
                    match(probe_batch, candidates)
                    for probe_batch in probes.to_batches()
                )

    return vectors_df.mapInArrow(match_batches, _MATCH_SCHEMA)


def _match_by_signature(
    vectors_df: DataFrame, seeds: range, match: Matcher
) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), STRETCH):
                block = batch.slice(start, STRETCH)
                # Deduplicate: a block that spans two seeds may contain the same key twice.
                block = block.take(pc.index_in(block["key"].unique(), block["key"]))
                yield match(block, block)

    sort_cols = ["seed", "signature", "key"]
    return (
        vectors_df.withColumn("seed", explode(lit(list(seeds))))
        .withColumn("signature", _weighted_minhash(col("cells"), col("seed")))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("key", "cells")
        .mapInArrow(match_batches, _MATCH_SCHEMA)
    )


def _weighted_minhash(entries: Column, seed: Column) -> Column:
    """Return the items with the smallest hash-based exponential draws, favouring higher weights."""

    def draw_exponential(entry: Column) -> Column:
        unit_draw = -log1p(-to_unit_interval(xxhash64(seed, entry["item"])))
        weighted_draw = unit_draw / F.pow(entry["weight"], _WEIGHT_POWER)
        return struct(weighted_draw.alias("time"), entry["item"].alias("item"))

    return F.slice(
        sort_array(transform(entries, draw_exponential)), 1, _SIGNATURE_ITEMS
    )["item"]


def _make_matcher(k: int) -> Matcher:
    """Build a top-k batch matcher as a closure, so executors need not import this package."""

    def to_unit_vectors(entries: pa.ListArray, vocabulary: np.ndarray) -> np.ndarray:
        row_idx = entries.value_parent_indices().to_numpy()
        items, weights = (
            entries.flatten().field(name).to_numpy() for name in ("item", "weight")
        )
        normalized = (
            weights / np.sqrt(np.bincount(row_idx, weights.astype(float) ** 2))[row_idx]
        )
        in_vocab = np.isin(items, vocabulary)
        dense = np.zeros((len(entries), len(vocabulary)))
        dense[row_idx[in_vocab], np.searchsorted(vocabulary, items[in_vocab])] = (
            normalized[in_vocab]
        )
        return dense

    def find_top_matches(
        queries: pa.RecordBatch, candidates: pa.RecordBatch
    ) -> pa.RecordBatch:
        vocabulary = np.unique(queries["cells"].flatten().field("item"))
        cosines = (
            to_unit_vectors(queries["cells"], vocabulary)
            @ to_unit_vectors(candidates["cells"], vocabulary).T
        )
        # Keep one extra match, since a vector may match itself.
        num_matches = min(k + 1, len(candidates))
        row_idx = np.repeat(np.arange(len(queries)), num_matches)
        col_idx = np.argpartition(-cosines, num_matches - 1, axis=1)[
            :, :num_matches
        ].ravel()
        pairs = {
            "key": queries["key"].take(row_idx),
            "neighbor_id": candidates["key"].take(col_idx),
        }
        # Round off floating-point noise in the matrix product, which varies with the batch shape.
        return pa.record_batch(
            {**pairs, "similarity": cosines[row_idx, col_idx].round(14)}
        )

    return find_top_matches


def _top_k_matches(matches_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("key").orderBy(desc("similarity"), "neighbor_id")
    rank = row_number().over(rank_window).alias("neighbor_rank")
    return (
        matches_df.filter((col("key") != col("neighbor_id")) & (col("similarity") > 0))
        .groupBy("key", "neighbor_id")
        .agg(F.max("similarity").alias("similarity"))
        .select("key", rank, "neighbor_id", "similarity")
        .filter(col("neighbor_rank") <= k)
    )


def _total_similarity(matches_df: DataFrame) -> float:
    return round(matches_df.agg(zeroifnull(F.sum("similarity"))).first()[0], 9)
