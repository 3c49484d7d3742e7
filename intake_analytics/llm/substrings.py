"""Deduplicate passages repeated from earlier documents using relative Lempel-Ziv parsing.

Texts are split into overlapping blocks of words, so that every window of ``min_words`` is fully
contained in one block. Each block is both a text to parse and a reference for later documents:

1. Index all windows to find the earlier blocks that could supply a long factor (match). One earlier
   occurrence per window is enough, so a passage in a million documents yields a million pairs.
2. Greedily factorize each block against those references, comparing the actual words.
3. Merge each document's factors into its duplicate spans.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    inline,
    inline_outer,
    isnotnull,
    monotonically_increasing_id,
    struct,
)

from intake_analytics.llm.batches import (
    chunk_slices,
    map_texts,
    pack_arrays,
    run_bounds,
    unpack_arrays,
)
from intake_analytics.llm.rows import fields, text_digest, unwrap_rows, wrap_rows
from intake_analytics.llm.tables import frugal_disk
from intake_analytics.llm.words import (
    SPANS_SCHEMA,
    WORD,
    Span,
    WindowHasher,
    as_spans,
    assign_buckets,
    remove_word_spans,
    merge_spans,
)
from intake_analytics.operators.numbering import sort_with_salt
from intake_analytics.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)

BLOCK_WINDOWS = 512
INDEX_CHUNK_BYTES = 4 * 2**20
BUCKET_WINDOWS = 1_000_000


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``duplicate_spans`` and the deduplicated ``kept_text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of a window of ``min_words`` that also occurs in the original text of a document with a
    smaller ``doc_id``. Repeats within a document are therefore preserved, rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching. Texts
    without duplicate spans, including nulls, are returned unchanged. ``block_windows`` controls the
    block size and does not affect the result.
    """
    factors = _factors_by_document(docs, WindowHasher(min_words), block_windows)
    df = wrap_rows(docs, "doc_id", "text", text_digest()).join(
        factors, ["doc_id", "digest"], "left"
    )
    schema = f"n_words long, n_removed long, duplicate_spans {SPANS_SCHEMA}, kept_text string"
    df = df.select("row", fields(map_texts(_remove_factors, schema, col("factors"))))
    df = df.withColumn("kept_text", coalesce("kept_text", "row.text"))
    return unwrap_rows(df, *df.columns[1:])


def find_long_factors(
    words: Sequence[bytes], reference: Sequence[bytes], hasher: WindowHasher
) -> Iterator[Span]:
    """Yield greedy longest matches in ``reference`` that span at least ``hasher.width`` words.

    A standard left-to-right parse resumes at the end of a factor and would miss a long match that
    starts inside it. This parse resumes at the first window that crosses the boundary, so factors
    may overlap.
    """
    reference_hashes = hasher(reference)
    window_hashes = hasher(words)
    order = np.argsort(reference_hashes)
    lower, upper = (
        reference_hashes[order].searchsorted(window_hashes, side)
        for side in ("left", "right")
    )
    next_start = 0
    for start in np.flatnonzero(lower < upper).tolist():
        if start >= next_start:
            positions = order[lower[start] : upper[start]]
            length = max(
                _common_prefix_length(words[start:], reference[pos:])
                for pos in positions
            )
            if length >= hasher.width:
                yield start, start + length
                next_start = start + length - hasher.width + 1


def _common_prefix_length(left: Sequence[bytes], right: Sequence[bytes]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _factors_by_document(
    docs: DataFrame, hasher: WindowHasher, block_windows: int
) -> DataFrame:
    """Materialize ``doc_id``, ``digest`` and ``factors`` for texts with at least one factor."""
    spark = docs.sparkSession
    output_dir = create_scratch_folder(spark, "factors")
    with frugal_disk(spark), scratch_scope(spark):
        blocks = materialize(_split_into_blocks(docs, hasher, block_windows))
        candidate_pairs = materialize(_reference_pairs(blocks, hasher))
        texts = blocks.select("block", "doc_id", "text")
        block_spans = map_texts(
            partial(_find_duplicate_spans, hasher), SPANS_SCHEMA, col("reference")
        )
        doc_span = struct(
            *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end"))
        )
        factors = (
            candidate_pairs.join(texts.alias("own"), col("later") == col("own.block"))
            .join(texts.alias("other"), col("earlier") == col("other.block"))
            .filter(col("other.doc_id") < col("own.doc_id"))
            .select("own.block", "own.text", col("other.text").alias("reference"))
            .select("block", inline(block_spans))
            .join(blocks.select("block", "doc_id", "digest", "offset"), "block")
            .groupBy("doc_id", "digest")
            .agg(collect_set(doc_span).alias("factors"))
        )
        return materialize(factors, output_dir)


def _split_into_blocks(
    docs: DataFrame, hasher: WindowHasher, block_windows: int
) -> DataFrame:
    """Split texts into overlapping blocks whose ``block`` ids increase with ``doc_id``."""

    def split_text(text: bytes) -> list[tuple[int, int, bytes]]:
        words, overlap = text.split(), hasher.width - 1
        offsets = range(0, len(words) - overlap, block_windows)
        word_blocks = [
            words[offset : offset + block_windows + overlap] for offset in offsets
        ]
        return [
            (offset, len(block) - overlap, b" ".join(block))
            for offset, block in zip(offsets, word_blocks)
        ]

    blocks = map_texts(
        split_text, "array<struct<offset: int, windows: int, text: binary>>"
    )
    texts = sort_with_salt(
        docs.select(col("doc_id").cast("long"), "text").dropna(), ["doc_id"]
    )
    return (
        texts.select("doc_id", text_digest(), blocks.alias("blocks"))
        .select("doc_id", "digest", inline_outer("blocks"))
        .filter(isnotnull("offset"))
        .withColumn("block", monotonically_increasing_id())
    )


def _reference_pairs(blocks: DataFrame, hasher: WindowHasher) -> DataFrame:
    """For each shared window, pair every ``later`` block with one ``earlier`` block containing it.

    Chunks of consecutive blocks shuffle their window hashes to index buckets as packed arrays.
    Each bucket emits candidate pairs, which are then deduplicated per chunk.
    """
    total_windows = blocks.agg(F.sum("windows")).first()[0] or 0
    num_buckets = max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        total_windows // BUCKET_WINDOWS,
    )
    return (
        blocks.mapInArrow(
            partial(_index_blocks, hasher, num_buckets),
            "bucket long, chunk long, hashes binary, rows binary, settled binary",
        )
        .groupBy("bucket")
        .applyInArrow(_pair_bucket, "chunk long, pairs binary")
        .groupBy("chunk")
        .applyInArrow(_distinct_pairs, "later long, earlier long")
    )


def _index_blocks(
    hasher: WindowHasher, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index blocks in chunks. ``chunk`` is the first block id; the others are 16-bit offsets."""
    for batch in batches:
        for start, end in pairwise(run_bounds(batch["block"].to_numpy() >> 16)):
            sorted_blocks = batch[start:end].sort_by("block")
            for row_slice in chunk_slices(
                pc.binary_length(sorted_blocks["text"]), INDEX_CHUNK_BYTES
            ):
                yield _index_chunk(
                    hasher, buckets, _drop_duplicate_rows(sorted_blocks[row_slice])
                )


def _drop_duplicate_rows(chunk: pa.RecordBatch) -> pa.RecordBatch:
    first_blocks = (
        pa.table(chunk)
        .group_by(["doc_id", "digest", "offset"])
        .aggregate([("block", "min")])
    )
    return chunk.filter(pc.is_in(chunk["block"], first_blocks["block_min"]))


def _index_chunk(
    hasher: WindowHasher, buckets: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Return one row per index bucket with its window ``hashes`` and their source ``rows``.

    Windows that occur in an earlier document of the same chunk are resolved locally and passed on
    only as block pairs in ``settled``. A passage found in every document is therefore shuffled to
    its buckets just once per chunk.
    """
    window_hashes = [hasher(text.split()) for text in chunk["text"].to_pylist()]
    hashes = np.concatenate(window_hashes)
    window_counts = chunk["windows"].to_numpy()
    doc_ids, block_ids = (
        np.repeat(chunk[name].to_numpy(), window_counts) for name in ("doc_id", "block")
    )
    duplicates, originals = _find_duplicate_windows(hashes, doc_ids)
    local_pairs = _distinct_rows(block_ids[duplicates], block_ids[originals])
    chunk_id = block_ids[0]

    hashes = np.delete(hashes, duplicates)
    block_ids = np.delete(block_ids, duplicates)
    bucket_ids = assign_buckets(hashes, buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int64),
            "chunk": np.full(len(bounds) - 1, chunk_id),
            "hashes": pack_arrays(hashes[order], bounds),
            "rows": pack_arrays(
                (block_ids[order] - chunk_id).astype(np.uint16), bounds
            ),
            "settled": pack_arrays(
                local_pairs, np.linspace(0, len(local_pairs), len(bounds), dtype=int)
            ),
        }
    )


def _pair_bucket(bucket: pa.Table) -> pa.Table:
    block_offsets = unpack_arrays(bucket["rows"], np.uint16)
    window_counts = (
        pc.binary_length(bucket["rows"]).to_numpy() // block_offsets.itemsize
    )
    block_ids = np.repeat(bucket["chunk"].to_numpy(), window_counts) + block_offsets
    duplicates, originals = _find_duplicate_windows(
        unpack_arrays(bucket["hashes"], np.uint64), block_ids
    )
    order = np.argsort(duplicates)
    bounds = duplicates[order].searchsorted([0, *np.cumsum(window_counts)])
    bucket_pairs = pack_arrays(
        block_ids[np.column_stack([duplicates, originals])[order]], bounds
    )
    pairs = pc.binary_join_element_wise(bucket_pairs, bucket["settled"], b"")
    return pa.table({"chunk": bucket["chunk"], "pairs": pairs}).filter(
        pc.not_equal(pairs, b"")
    )


def _distinct_pairs(answers: pa.Table) -> pa.Table:
    pairs = _distinct_rows(*unpack_arrays(answers["pairs"], np.int64).reshape(-1, 2).T)
    return pa.table({"later": pairs[:, 0], "earlier": pairs[:, 1]})


def _distinct_rows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    rows = np.column_stack([left, right])[np.lexsort((right, left))]
    return rows[np.diff(rows, axis=0, prepend=-1).any(axis=1)]


def _find_duplicate_windows(
    hashes: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of windows also seen at a lower rank, and of their lowest-rank matches."""
    order = np.argsort(hashes)
    counts = np.diff(run_bounds(hashes[order]))
    repeated = order[np.repeat(counts > 1, counts)]
    repeated = repeated[np.lexsort((repeated, ranks[repeated], hashes[repeated]))]
    bounds = run_bounds(hashes[repeated])
    originals = np.repeat(repeated[bounds[:-1]], np.diff(bounds))
    is_duplicate = ranks[repeated] > ranks[originals]
    return repeated[is_duplicate], originals[is_duplicate]


def _find_duplicate_spans(
    hasher: WindowHasher, text: bytes, reference: bytes
) -> list[Span]:
    return merge_spans(find_long_factors(text.split(), reference.split(), hasher))


def _remove_factors(text: bytes, factors: list[dict] | None) -> tuple:
    spans = merge_spans(as_spans(factors))
    num_removed = sum(end - start for start, end in spans)
    return (
        len(text.split()),
        num_removed,
        spans,
        remove_word_spans(text, WORD, spans) if spans else None,
    )
