"""Detect and remove benchmark passages in training documents.

Texts are lower-cased (A to Z only) and split on non-alphanumeric ASCII characters. A benchmark
item's windows are its n-grams of ``width`` words, or the whole item if it is shorter. Their hashes
are broadcast, each document's windows are looked up, and every hash match is verified against the
words. No document is shuffled unless the benchmark is too large for one broadcast.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    octet_length,
    pmod,
    xxhash64,
)

from intake_analytics.llm.batches import map_texts, text_bytes
from intake_analytics.llm.rows import fields, text_digest, unwrap_rows, wrap_rows
from intake_analytics.llm.words import (
    SPANS_SCHEMA,
    Span,
    WindowHasher,
    as_spans,
    remove_word_spans,
    hash_words,
    merge_spans,
)
from intake_analytics.operators.joins import lookup
from intake_analytics.sources.scratch import materialize

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_ALL_BYTES = [bytes([code]) for code in range(256)]
_NORMALIZATION_TABLE = b"".join(
    b.lower() if re.match(WORD.encode(), b) else b" " for b in _ALL_BYTES
)
_SLOT_BITS = 24


class OverlapConfig(NamedTuple):
    """Settings for contamination detection.

    ``broadcast_bytes`` limits the benchmark text per broadcast; the broadcast itself is about five
    times as large. A larger benchmark takes one scan per shard and gives the same result.
    """

    width: int = 13
    min_hit_percent: int = 5
    broadcast_bytes: int = 16 * 2**20


class WindowIndex(NamedTuple):
    """Benchmark windows sorted by hash, each with its item index and its offset into ``text``."""

    occupied: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    text: bytes
    item_ids: list[str | None]
    widths: list[int]

    def occurrences(
        self, words: list[bytes], hasher: WindowHasher
    ) -> Iterator[tuple[list[Span], set[str | None]]]:
        """Yield the spans and item ids of each benchmark window found in ``words``.

        Each distinct window is verified once, however often it occurs.
        """
        word_hashes = hash_words(words)
        for width in self.widths:
            hashes = hasher.combine(word_hashes, width)
            starts = np.flatnonzero(self.occupied[hashes >> 64 - _SLOT_BITS])
            lower, upper = (
                self.hashes.searchsorted(hashes[starts], s) for s in ("left", "right")
            )
            candidates = defaultdict(list)
            for hit in np.flatnonzero(lower < upper):
                start = int(starts[hit])
                passage = b" ".join(words[start : start + width]) + b" "
                candidates[passage, range(lower[hit], upper[hit])].append(
                    (start, start + width)
                )
            for (passage, entries), spans in candidates.items():
                verified_ids = {
                    self.item_ids[self.items[entry]]
                    for entry in entries
                    if self.text.startswith(passage, self.offsets[entry])
                }
                if verified_ids:
                    yield spans, verified_ids


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, the sorted ``item_ids`` and ``contaminated``.

    A hit is a word inside any matched window. A document is contaminated if it has a hit and at
    least ``min_hit_percent`` of its words are hits. An item without words matches nothing. Item
    ids are deduplicated and cast to strings; an item with a null id can match but is not listed.
    """
    rows = _flag_contamination(docs, benchmark, overlap)
    return unwrap_rows(rows, *rows.columns[1:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Filter out contaminated rows, leaving the rest unchanged."""
    return unwrap_rows(
        _flag_contamination(docs, benchmark, overlap).filter(~col("contaminated"))
    )


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove the matched words from ``text``. Rows without hits are unchanged."""

    def remove_hits(text: bytes, spans: list[dict]) -> str | None:
        return remove_word_spans(text, WORD, as_spans(spans)) if spans else None

    rows = _flag_contamination(docs, benchmark, overlap).withColumn(
        "text", col("row.text")
    )
    cleaned_text = coalesce(map_texts(remove_hits, "string", col("hit_spans")), "text")
    return unwrap_rows(
        rows.withColumn("row", col("row").withField("text", cleaned_text))
    )


def _flag_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    hasher = WindowHasher(overlap.width)
    *prior_shards, last_shard = _split_benchmark(benchmark, overlap.broadcast_bytes)
    rows, prior_cols = wrap_rows(docs, "text", text_digest()), []
    if prior_shards:
        prior_hits = reduce(
            DataFrame.union, [_materialize_hits(docs, s, hasher) for s in prior_shards]
        )
        prior_cols = ["hit_spans", "item_ids"]
        agg_exprs = [flatten(collect_set(name)).alias(name) for name in prior_cols]
        rows = rows.join(
            lookup(prior_hits.groupBy("digest").agg(*agg_exprs)), "digest", "left"
        )
    hits = _find_hits(
        _broadcast_windows(last_shard, hasher), hasher, *map(col, prior_cols)
    )
    n_hit, n_words = col("n_hit"), col("n_words")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= overlap.min_hit_percent * n_words)
    return rows.select("row", fields(hits)).withColumn("contaminated", is_contaminated)


def _split_benchmark(benchmark: DataFrame, max_shard_bytes: int) -> list[DataFrame]:
    """Hash-partition items into shards of at most ``max_shard_bytes`` plus their longest item."""
    items = benchmark.select("item_id", "text").distinct()
    item_bytes = octet_length(concat_ws("", "item_id", "text"))
    num_shards = 1
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), num_shards)
        sizes = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        largest_size = sizes.agg(F.max("bytes")).first()[0] or 0
        if largest_size <= max_shard_bytes:
            return [items.filter(shard_id == i) for i in range(num_shards)]
        num_shards = math.ceil(num_shards * largest_size / max_shard_bytes)


def _broadcast_windows(shard: DataFrame, hasher: WindowHasher) -> Broadcast:
    items = shard.select(col("item_id").cast("string"), text_bytes()).toArrow()
    text, widths = bytearray(), set()
    hashes, offsets = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for item in items["text"]:
        words = item.as_py().translate(_NORMALIZATION_TABLE).split()
        widths.add(min(len(words), hasher.width))
        hashes.append(hasher.or_whole(words))
        offsets.append(
            np.cumsum([len(text), *(len(w) + 1 for w in words)])[: len(hashes[-1])]
        )
        text += b" ".join(words) + b" \n"
    item_indices = np.repeat(
        np.arange(len(items), dtype=np.int32), [len(h) for h in hashes[1:]]
    )
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    occupied = np.zeros(2**_SLOT_BITS, bool)
    occupied[hashes >> 64 - _SLOT_BITS] = True
    index = WindowIndex(
        occupied=occupied,
        hashes=hashes[order],
        items=item_indices[order],
        offsets=np.concatenate(offsets)[order],
        text=bytes(text),
        item_ids=items["item_id"].to_pylist(),
        widths=sorted(widths - {0}),
    )
    # Broadcast a plain tuple, since executors without this package cannot unpickle the class.
    return shard.sparkSession.sparkContext.broadcast(tuple(index))


def _materialize_hits(
    docs: DataFrame, shard: DataFrame, hasher: WindowHasher
) -> DataFrame:
    """Materialize one shard's hits so its broadcast can be destroyed before the next is created."""
    broadcast_index = _broadcast_windows(shard, hasher)
    hits = docs.select(text_digest(), fields(_find_hits(broadcast_index, hasher)))
    materialized_hits = materialize(hits.filter(col("n_hit") > 0))
    broadcast_index.destroy()
    return materialized_hits


def _find_hits(
    broadcast_index: Broadcast, hasher: WindowHasher, *prior_cols: Column
) -> Column:
    """Find each text's hits in the index and merge in the spans and item ids of prior shards."""

    def scan(
        text: bytes, prior_spans: list | None = None, prior_ids: list | None = None
    ) -> tuple:
        words = text.translate(_NORMALIZATION_TABLE).split()
        spans, item_ids = as_spans(prior_spans), set(prior_ids or ())
        for hit_spans, hit_ids in WindowIndex(*broadcast_index.value).occurrences(
            words, hasher
        ):
            spans += hit_spans
            item_ids |= hit_ids
        spans = merge_spans(spans)
        n_hit = sum(end - start for start, end in spans)
        return len(words), n_hit, spans, sorted(item_ids - {None})

    schema = (
        f"n_words long, n_hit long, hit_spans {SPANS_SCHEMA}, item_ids array<string>"
    )
    return map_texts(scan, schema, *prior_cols)
