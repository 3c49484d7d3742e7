"""Tests for shard balance, source distribution and deterministic assignment."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from intake_analytics.llm import queries
from intake_analytics.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows
from tests.helpers import CLUSTER_LIKE_SETTINGS, create_df, settings
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_ordered_by_id,
    make_document,
    read_document_texts,
)

SOURCE_COUNTS = {"hot": 700, "books": 190, None: 90, "rare": 21, "single": 1}
ROWS = [
    make_document(number % 150, f"{source} {number % 150}", source=source)
    for source, count in SOURCE_COUNTS.items()
    for number in range(count)
]


def test_shards_are_stratified_by_source_and_deterministic_per_seed(spark):
    docs_df = create_df(spark, ROWS, DOCUMENTS_SCHEMA)
    assigned_rows = assign_shards(docs_df, 7).collect()
    assert_same_rows([row[:-2] for row in assigned_rows], ROWS)
    for shard in range(7):
        shard_rows = sorted(
            (row for row in assigned_rows if row.shard == shard),
            key=lambda row: row.slot,
        )
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows))) and len(
            shard_rows
        ) in (143, 144)
        for subset in (shard_rows, shard_rows[:50]):
            counts = Counter(row.source for row in subset)
            assert all(
                abs(counts[s] - n * len(subset) / len(ROWS)) < 2
                for s, n in SOURCE_COUNTS.items()
            )

    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert_same_rows(
            assign_shards(docs_df.repartition(3), 7).collect(), assigned_rows
        )
    assert (
        len(set(assign_shards(docs_df, 7, seed=1).collect()) & set(assigned_rows)) < 50
    )


def test_write_shards_sorts_by_slot_and_rejects_existing_path(spark, tmp_path):
    docs_df = create_df(spark, ROWS, DOCUMENTS_SCHEMA)
    output_dir = tmp_path / "shards"
    assert write_shards(docs_df, str(output_dir), 3).count() == len(ROWS)
    for shard in range(3):
        files = sorted(output_dir.glob(f"shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(334))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs_df.limit(1), str(output_dir), 3)


def test_sample_is_sharded_without_data_loss(spark, sample_dir):
    manifest = collect_ordered_by_id(
        queries.training_shards(spark, sample_dir), "size", "text_crc32", "shard"
    )
    texts = [text.encode() for text in read_document_texts(sample_dir)]
    assert [row[:2] for row in manifest] == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    shard_sizes = Counter(shard for *_, shard in manifest)
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
