"""Global sorting and consecutive row numbering without moving a table to a single partition."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from intake_analytics.functions.columns import nulls_last
from intake_analytics.sources.scratch import materialize

TOP_ROWS = 100_000
COPIES_PER_CHUNK = 100_000


def sort_with_salt(
    rows: DataFrame, sort_cols: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Sort globally, ascending with nulls last, while handling skewed sort keys.

    Ties are salted with their source partition ID; a plain sort would send them all to one task.
    Spark chooses the partition count unless ``num_partitions`` is given.
    """
    sort_keys = nulls_last(sort_cols)
    partition_args = [num_partitions] if num_partitions else []
    return (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*partition_args, *sort_keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_keys)
    )


def add_row_numbers(rows: DataFrame, sort_cols: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number ordered by ``sort_cols``; ties get consecutive numbers."""
    return add_row_numbers_by_run(
        sort_with_salt(rows, sort_cols), spark_partition_id(), name
    )


def add_row_numbers_by_run(rows: DataFrame, run_id: Column, name: str) -> DataFrame:
    """Add a 1-based row number ordered by ``run_id``, then by read order.

    A run is read contiguously by one task: a sorted partition or a whole file. Row IDs are
    materialized before the runs are counted, so recomputation cannot change them. Only one row
    per run is collected and broadcast.
    """
    indexed_df = materialize(
        rows.withColumns({"_run": run_id, "_place": monotonically_increasing_id()})
    )
    run_sizes_df = indexed_df.groupBy("_run").agg(
        F.max("_place").alias("_last"), F.count("*").alias("_rows")
    )
    run_stats = run_sizes_df.toArrow().sort_by("_run")
    run_stats = run_stats.append_column("_end", pc.cumulative_sum(run_stats["_rows"]))
    row_number = col("_end") - (col("_last") - col("_place"))
    return indexed_df.join(
        broadcast(rows.sparkSession.createDataFrame(run_stats)), "_run"
    ).select(row_number.alias(name), *rows.columns)


def page(
    rows: DataFrame, sort_cols: Sequence[str], offset: int, limit: int
) -> DataFrame:
    """Return up to ``limit`` sorted rows after skipping ``offset``, each with its ``position``.

    Early pages use a top-N query; deeper pages number the whole table in parallel.
    """
    if offset < 0 or limit < 0:
        raise ValueError(
            f"offset and limit must not be negative, got {offset} and {limit}"
        )
    end = offset + limit
    if end <= TOP_ROWS:
        position = (
            F.row_number().over(Window.orderBy(*nulls_last(sort_cols))).cast("long")
        )
        top_df = rows.orderBy(*nulls_last(sort_cols)).limit(end)
        numbered_df = top_df.select(position.alias("position"), "*")
    else:
        numbered_df = add_row_numbers(rows, sort_cols, "position")
    return numbered_df.filter(col("position").between(offset + 1, end)).orderBy(
        "position"
    )


def number_duplicates(rows: DataFrame, name: str) -> DataFrame:
    """Number each set of duplicate rows from 1, independently of input order."""
    return repeat_rows(rows.groupBy(rows.columns).agg(F.count("*").alias(name)), name)


def repeat_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, replacing it with a 1-based index.

    Rows with very large counts are exploded in chunks across multiple tasks.
    """
    count = col(copies)
    offset = col("_done")
    chunk_size = lit(COPIES_PER_CHUNK).cast("long")
    first_chunks_df = rows.filter(count > 0).withColumn("_done", lit(0))
    remaining_chunks_df = (
        rows.filter(count > chunk_size)
        .withColumn("_done", explode(sequence(chunk_size, count - 1, chunk_size)))
        .repartition(rows.sparkSession.sparkContext.defaultParallelism, "_done")
    )
    copy_number = explode(sequence(offset + 1, least(offset + chunk_size, count)))
    return (
        first_chunks_df.union(remaining_chunks_df)
        .withColumn(copies, copy_number)
        .drop("_done")
    )
