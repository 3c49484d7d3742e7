"""Build the word shingle set of each distinct text, ordered by ascending corpus frequency.

A corpus has about as many shingles as words, too many to shuffle as rows. Instead, texts are hash
partitioned into blocks of a few megabytes. Each block pre-aggregates its shingle counts and
shuffles them to hash buckets as packed arrays. Each bucket sums the counts and returns frequency
classes in input order. A shingle that occurs in every text adds only one entry per block.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from intake_analytics.llm.batches import (
    pack_arrays,
    run_bounds,
    text_bytes,
    unpack_arrays,
)
from intake_analytics.llm.rows import text_digest
from intake_analytics.llm.words import WORD, WindowHasher, assign_buckets
from intake_analytics.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)

BLOCK_BYTES = 6 * 2**20
BLOCKS_PER_CORE = 3

_SHINGLE_SETS_SCHEMA = "text_id long, digest binary, first_doc long, copies long, size long, tokens array<long>"
_HASH_BITS = 56


def ranked_shingle_sets(
    docs: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Materialize the shingle set of each distinct text that contains at least one word.

    The output columns are ``text_id``, ``digest``, ``first_doc``, ``copies``, the set's ``size``
    and its ``tokens`` in ascending order. A token is a shingle's frequency class followed by 56
    bits of its hash. Shingles unique to one text would sort first and never match, so they only
    count towards ``size``. ``tokens`` is null if less than ``threshold_percent`` of the set occurs
    in other texts.
    """
    spark = docs.sparkSession
    hasher = WindowHasher(width)
    output_dir = create_scratch_folder(spark, "shingles")
    with scratch_scope(spark):
        texts = materialize(_distinct_texts(docs))
        total_bytes = texts.agg(F.sum("bytes")).first()[0] or 0
        min_partitions = BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
        num_partitions = max(min_partitions, math.ceil(total_bytes / BLOCK_BYTES))
        blocks = texts.withColumn(
            "block", pmod(xxhash64("digest"), num_partitions)
        ).groupBy("block")
        counts = blocks.applyInArrow(
            lambda block: _count_block(hasher, num_partitions, block),
            "block long, bucket long, keys binary, counts binary",
        )
        classes = counts.groupBy("bucket").applyInArrow(
            _classify_bucket, "block long, bucket long, classes binary"
        )
        shingle_sets = blocks.cogroup(classes.groupBy("block")).applyInArrow(
            lambda block, bucket_classes: _rank_block(
                hasher, num_partitions, threshold_percent, block, bucket_classes
            ),
            _SHINGLE_SETS_SCHEMA,
        )
        return materialize(shingle_sets, output_dir)


def _distinct_texts(docs: DataFrame) -> DataFrame:
    return (
        docs.filter(col("text").rlike(WORD))
        .groupBy("text")
        .agg(
            F.min("doc_id").cast("long").alias("first_doc"), count("*").alias("copies")
        )
        .select(
            monotonically_increasing_id().alias("text_id"),
            text_digest(),
            "first_doc",
            "copies",
            octet_length("text").alias("bytes"),
            text_bytes(),
        )
    )


def _shingle_sets(hasher: WindowHasher, block: pa.Table) -> list[np.ndarray]:
    sorted_hashes = (
        np.sort(hasher.or_whole(text.as_py().lower().split())) for text in block["text"]
    )
    return [hashes[run_bounds(hashes)[:-1]] for hashes in sorted_hashes]


def _frequency_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build each shingle's counting key from its bucket id and the low 32 bits of its hash.

    Shingles with colliding keys are counted together. This changes their rank consistently across
    all texts, so pruning is slightly less effective but no matching pair is missed.
    """
    return assign_buckets(hashes, num_buckets) << 32 | hashes & 0xFFFFFFFF


def _count_block(hasher: WindowHasher, num_buckets: int, block: pa.Table) -> pa.Table:
    keys = _frequency_keys(np.concatenate(_shingle_sets(hasher, block)), num_buckets)
    keys, counts = np.unique(keys, return_counts=True)
    bounds = run_bounds(keys >> 32)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(bounds) - 1),
            "bucket": (keys[bounds[:-1]] >> 32).astype(np.int64),
            "keys": pack_arrays(keys.astype(np.uint32), bounds),
            "counts": pack_arrays(counts.astype(np.uint32), bounds),
        }
    )


def _classify_bucket(asked: pa.Table) -> pa.Table:
    """Assign log-scale frequency classes: 0 for a frequency of one, plus 3 per doubling."""
    keys = unpack_arrays(asked["keys"], np.uint32)
    shingle_ids = pc.dictionary_encode(pa.array(keys)).indices.to_numpy()
    frequencies = np.bincount(shingle_ids, unpack_arrays(asked["counts"], np.uint32))
    classes = np.ceil(3 * np.log2(frequencies)).astype(np.uint8)
    end_offsets = np.cumsum(pc.binary_length(asked["keys"]).to_numpy()) // keys.itemsize
    packed_classes = pack_arrays(classes[shingle_ids], [0, *end_offsets])
    return asked.select(["block", "bucket"]).append_column("classes", packed_classes)


def _rank_block(
    hasher: WindowHasher,
    num_buckets: int,
    threshold_percent: int,
    block: pa.Table,
    bucket_classes: pa.Table,
) -> pa.Table:
    shingle_sets = _shingle_sets(hasher, block)
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    _, inverse_indices = np.unique(
        _frequency_keys(np.concatenate(shingle_sets), num_buckets), return_inverse=True
    )
    classes = unpack_arrays(bucket_classes.sort_by("bucket")["classes"], np.uint8)[
        inverse_indices
    ]
    tokens = []
    for hashes, text_classes in zip(
        shingle_sets, np.split(classes, np.cumsum(sizes)[:-1])
    ):
        shared = np.flatnonzero(text_classes)
        if 100 * len(shared) < threshold_percent * len(hashes):
            tokens.append(None)
        else:
            text_tokens = (
                text_classes[shared].astype(np.uint64) << _HASH_BITS
                | hashes[shared] >> 64 - _HASH_BITS
            )
            tokens.append(np.sort(text_tokens.view(np.int64)))
    return (
        block.select(["text_id", "digest", "first_doc", "copies"])
        .append_column("size", pa.array(sizes))
        .append_column("tokens", pa.array(tokens, pa.list_(pa.int64())))
    )
