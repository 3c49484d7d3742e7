"""Stratified sharding that preserves the corpus's source mix through proportional interleaving.

The rows of each source are shuffled by a seeded hash and spaced evenly between 0 and 1. When sorted
by this fractional rank, any contiguous range contains each source proportionally, so the sorted
rows can be split into equal shards. Both sorts are range-partitioned, which spreads skewed sources
and duplicate rows across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    pmod,
    to_json,
    xxhash64,
)

from intake_analytics.llm.rows import unwrap_rows, wrap_rows
from intake_analytics.llm.tables import frugal_disk
from intake_analytics.operators.joins import join_null_safe, lookup
from intake_analytics.operators.numbering import add_row_numbers
from intake_analytics.sources.scratch import scratch_scope


def assign_shards(
    docs: DataFrame, shards: int, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within the shard, both zero-based and contiguous.

    Shard sizes differ by at most one row; some shards are empty if there are fewer rows than
    shards. The result is deterministic for the same rows and seed. Null is treated as its own
    stratum, and duplicate rows each get a slot.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, got {shards}")
    shuffle_key = xxhash64(lit(seed), "doc_id", "text")
    wrapped_df = wrap_rows(
        docs, col(stratum).alias("stratum"), shuffle_key.alias("draw")
    )
    wrapped_df = wrapped_df.withColumn(
        "tie", xxhash64(to_json(col("row").dropFields("text")))
    )
    with frugal_disk(docs.sparkSession):
        shuffled_df = add_row_numbers(wrapped_df, ["stratum", "draw", "tie"], "place")
        interleaved_df = add_row_numbers(
            _fractional_ranks(shuffled_df, seed), ["fraction", "place"], "position"
        )

    n_rows = max(1, shuffled_df.count())
    position = col("position") - 1
    shard = call_function("div", position * shards, lit(n_rows))
    shard_start = call_function("div", shard * n_rows + shards - 1, lit(shards))
    shard_cols = {"shard": shard.cast("int"), "slot": position - shard_start}
    return unwrap_rows(interleaved_df.withColumns(shard_cols), *shard_cols)


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: int,
    stratum: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Write the output of ``assign_shards`` partitioned by ``shard``, then read it back.

    A shard may span many Parquet files, each sorted by ``slot``, so no task has to write a whole
    shard. Fails if ``output_dir`` already exists.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        sharded_df = assign_shards(docs, shards, stratum, seed)
        writer = sharded_df.sortWithinPartitions("shard", "slot").write
        writer.parquet(
            output_dir, mode="errorifexists", partitionBy="shard", compression="zstd"
        )
    return spark.read.schema(sharded_df.schema).parquet(output_dir)


def _fractional_ranks(shuffled_df: DataFrame, seed: int) -> DataFrame:
    """Space each stratum's rows evenly. A seeded offset keeps small strata from clustering."""
    strata_df = shuffled_df.groupBy("stratum").agg(
        F.min("place").alias("first"), count("*").alias("members")
    )
    offset = pmod(xxhash64(lit(seed), "stratum"), 2**20) / 2**20
    fractional_rank = (col("place") - col("first") + offset) / col("members")
    joined_df = join_null_safe(shuffled_df, lookup(strata_df), ["stratum"])
    return joined_df.select("row", "place", fractional_rank.alias("fraction"))
