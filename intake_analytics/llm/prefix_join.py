"""Prefix-filtered similarity self-join of ranked shingle sets, partitioned into bounded tiles.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Two sets can only reach the similarity threshold if their rarest common token is in both prefixes.

A naive join would emit a pair once per shared prefix token and enumerate every pair in a large
near-duplicate cluster. Instead, each token is assigned to an *anchor*, the lowest text id with that
token in its prefix, and each set is replicated once per anchor of its prefix. An anchor's sets are
split into slices, and each pair of slices is compared in a *tile*. A candidate pair is verified
exactly once, under the anchor of its rarest common token. Texts in the same *clique* are already
known to be linked, so they are only compared with texts outside it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from intake_analytics.operators.joins import splittable
from intake_analytics.sources.scratch import materialize

SLICE_TEXTS = 512
SLICE_TOKENS = 400_000


def build_anchor_members(sets_df: DataFrame, threshold_percent: int) -> DataFrame:
    """Materialize one row per anchor and text, with the anchor's prefix positions in ``owns``."""
    n_shared = size("tokens")
    prefix = F.slice(
        "tokens", 1, n_shared - ceil(col("size") * threshold_percent / 100) + 1
    )
    postings_df = sets_df.select(
        "text_id", n_shared.alias("shared"), prefix.alias("prefix")
    ).select("text_id", "shared", posexplode("prefix").alias("place", "token"))
    anchors_df = (
        postings_df.groupBy("token")
        .agg(F.min("text_id").alias("anchor"), count("*").alias("texts"))
        .filter(col("texts") > 1)
    )
    return materialize(
        postings_df.join(splittable(anchors_df), "token")
        .groupBy("anchor", "text_id", "shared")
        .agg(collect_list("place").alias("owns"))
    )


def group_prefix_tiles(
    sets_df: DataFrame, members_df: DataFrame, slice_texts: int
) -> GroupedData:
    """Group ranked sets that share a prefix token into input tables for ``Tile``.

    ``members_df`` is the output of ``build_anchor_members`` plus a nullable ``clique`` column. An
    anchor's largest clique gets dedicated *closed* slices, numbered after the *open* ones. Closed
    slices are never compared with each other.
    """
    id_hash = xxhash64("text_id")
    n_open = col("open_slices")
    n_closed = col("closed_slices")
    is_closed = col("clique") == col("closed_clique")
    slice_id = when(is_closed, n_open + pmod(id_hash, n_closed)).otherwise(
        pmod(id_hash, n_open)
    )
    n_tiles = when(is_closed, n_open).otherwise(n_open + n_closed)
    return (
        members_df.join(
            splittable(_slices_by_anchor(members_df, slice_texts)), "anchor"
        )
        .select(
            "anchor",
            "text_id",
            "owns",
            "clique",
            slice_id.alias("slice"),
            n_tiles.alias("met"),
        )
        .join(sets_df.filter(isnotnull("tokens")).drop("digest"), "text_id")
        .withColumn("clique", coalesce("clique", "text_id"))
        .withColumn("other", explode(sequence(lit(0), col("met") - 1)))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .drop("met", "other")
        .groupBy("anchor", "low", "high")
    )


def slice_count(n_texts: Column, n_tokens: Column, slice_texts: int) -> Column:
    """Return the number of slices needed for the given text count and total token count."""
    return ceil(greatest(n_texts / slice_texts, n_tokens / SLICE_TOKENS))


def _slices_by_anchor(members_df: DataFrame, slice_texts: int) -> DataFrame:
    """Count slices per anchor. Anchors whose texts form one clique need no tile and are omitted."""
    largest_clique = F.max(
        when(isnotnull("clique"), struct("texts", "volume", "clique"))
    )
    clique_texts, clique_tokens = (
        coalesce(largest_clique[name], lit(0)) for name in ("texts", "volume")
    )
    n_open = slice_count(
        F.sum("texts") - clique_texts, F.sum("volume") - clique_tokens, slice_texts
    )
    return (
        members_df.groupBy("anchor", "clique")
        .agg(count("*").alias("texts"), F.sum("shared").alias("volume"))
        .groupBy("anchor")
        .agg(
            largest_clique["clique"].alias("closed_clique"),
            slice_count(clique_texts, clique_tokens, slice_texts).alias(
                "closed_slices"
            ),
            n_open.alias("open_slices"),
        )
        .filter(col("open_slices") > 0)
    )


class Tile:
    """A join of two slices of an anchor's sets: the high slice probes an index of the low slice.

    The tokens of all sets are stored in one flat array, encoded as their ranks within the tile.
    """

    SUFFIX_PARTS = 8

    def __init__(self, table: pa.Table, threshold_percent: int) -> None:
        self._percent = threshold_percent
        self._owns = table["owns"].to_pylist()
        self._sizes = table["size"].to_numpy()
        self._slices = table["slice"].to_numpy()
        self._cliques = table["clique"].to_numpy()
        self._low = table["low"][0].as_py()
        self._high = table["high"][0].as_py()

        tokens = table["tokens"].combine_chunks()
        lengths = tokens.value_lengths().to_numpy()
        vocabulary, self._ranks = np.unique(
            tokens.flatten().to_numpy(), return_inverse=True
        )
        self._ends = np.cumsum(lengths)
        self._starts = self._ends - lengths
        self._rows = np.repeat(np.arange(len(table)), lengths)
        self._in_probe = np.zeros(len(vocabulary), bool)
        self._by_row_and_rank = self._rows << 32 | self._ranks

        # Suffix length at each position; the prefix ends when too few tokens remain for a match.
        self._left = self._ends[self._rows] - np.arange(len(self._ranks))
        self._in_prefix = (
            100 * self._left >= threshold_percent * self._sizes[self._rows]
        )
        postings = np.flatnonzero(
            self._in_prefix & (self._slices[self._rows] == self._low)
        )
        self._index = postings[np.argsort(self._ranks[postings])]
        self._index_ranks = self._ranks[self._index]

    def links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (probe row, matching rows, intersection sizes) for each probe row with a match."""
        for row in np.flatnonzero(self._slices == self._high):
            probe = self._ranks[self._starts[row] : self._ends[row]]
            candidates = self._first_meetings(row, probe)
            if not len(candidates):
                continue
            candidates = candidates[
                self._passes_length(row, candidates)
                & self._passes_position(row, probe, candidates)
            ]
            candidates = candidates[
                self._suffix_bound(probe, candidates)
                >= self._overlap_needed(row, candidates)
            ]
            overlaps = self._overlaps(probe, candidates)
            is_match = overlaps >= self._overlap_needed(row, candidates)
            if is_match.any():
                yield row, self._rows[candidates[is_match]], overlaps[is_match]

    def _first_meetings(self, row: int, probe: np.ndarray) -> np.ndarray:
        """Return the offset of each candidate's rarest common token, if this anchor owns it."""
        prefix = probe[self._in_prefix[self._starts[row] : self._ends[row]]]
        posting_bounds = (
            self._index_ranks.searchsorted(prefix, side) for side in ("left", "right")
        )
        postings = self._index[_concat_ranges(*posting_bounds)]
        if self._low == self._high:
            postings = postings[self._rows[postings] < row]
        first_hits = np.full(len(self._sizes), len(self._ranks))
        np.minimum.at(first_hits, self._rows[postings], postings)
        first_hits = first_hits[
            (first_hits < len(self._ranks)) & (self._cliques != self._cliques[row])
        ]
        is_owned = np.zeros(len(prefix), bool)
        is_owned[self._owns[row]] = True
        return first_hits[is_owned[prefix.searchsorted(self._ranks[first_hits])]]

    def _overlap_needed(self, row: int, candidates: np.ndarray) -> np.ndarray:
        combined_sizes = self._sizes[row] + self._sizes[self._rows[candidates]]
        return -(-self._percent * combined_sizes // (100 + self._percent))

    def _passes_length(self, row: int, candidates: np.ndarray) -> np.ndarray:
        probe_size = self._sizes[row]
        candidate_sizes = self._sizes[self._rows[candidates]]
        return 100 * np.minimum(
            probe_size, candidate_sizes
        ) >= self._percent * np.maximum(probe_size, candidate_sizes)

    def _passes_position(
        self, row: int, probe: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Check that both sets have enough tokens remaining, starting at their first common one."""
        probe_remaining = len(probe) - probe.searchsorted(self._ranks[candidates])
        return np.minimum(
            probe_remaining, self._left[candidates]
        ) >= self._overlap_needed(row, candidates)

    def _suffix_bound(self, probe: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Bound the overlap by splitting both suffixes at shared pivots and summing shorter parts."""
        pivots = probe[len(probe) * np.arange(self.SUFFIX_PARTS) // self.SUFFIX_PARTS]
        boundaries = np.maximum(
            np.append(pivots, probe[-1] + 1), self._ranks[candidates, None]
        )
        candidate_offsets = self._by_row_and_rank.searchsorted(
            self._rows[candidates, None] << 32 | boundaries
        )
        return np.minimum(
            np.diff(probe.searchsorted(boundaries)), np.diff(candidate_offsets)
        ).sum(axis=1)

    def _overlaps(self, probe: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        suffix_lengths = self._left[candidates]
        self._in_probe[probe] = True
        is_common = self._in_probe[
            self._ranks[_concat_ranges(candidates, candidates + suffix_lengths)]
        ]
        self._in_probe[probe] = False
        return np.add.reduceat(
            is_common, np.cumsum(suffix_lengths) - suffix_lengths, dtype=np.int64
        )


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
