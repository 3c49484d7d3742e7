"""Skew-aware aggregation of stored tables on high-cardinality keys, with bounded task sizes.

Spark runs a partial aggregation in each map task before shuffling. A Parquet split can hold ten
million rows, so with small groups that step spills nearly all of them to disk for no benefit. This
module repartitions first and uses map-side aggregation only for hot keys.

The task count and hot keys are estimated from a sample. The sample affects only partitioning:
every row is aggregated, and results do not depend on it.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

ROWS_PER_TASK = 500_000
_SAMPLES_PER_TASK = 200
# A task may grow to this multiple of ROWS_PER_TASK to stay within the bypass merge threshold.
_MAX_SKEW_FACTOR = 5
_BYPASS_MERGE_THRESHOLD_KEY = "spark.shuffle.sort.bypassMergeThreshold"


@dataclass(frozen=True)
class Spread:
    """A table's estimated task count and the hashes of its hot keys (over half a task's rows)."""

    tasks: int
    hot_hashes: dict[tuple[str, ...], list[int]]

    @classmethod
    def of(cls, rows: DataFrame, *key_sets: Sequence[str]) -> "Spread":
        """Estimate the task count and hot keys in a single scan of the key columns."""
        hashes = posexplode(array(*(xxhash64(*keys) for keys in key_sets)))
        key_cols = sorted({key for keys in key_sets for key in keys})
        sample_df = rows.select(key_cols).sample(
            _SAMPLES_PER_TASK / ROWS_PER_TASK, seed=0
        )
        counts_df = (
            sample_df.select(hashes.alias("key_set", "hash"))
            .groupBy("key_set", "hash")
            .count()
        )
        hot_key = when(col("count") * 2 > _SAMPLES_PER_TASK, struct("key_set", "hash"))
        hash_count, hot_keys = counts_df.agg(
            zeroifnull(F.sum("count")), collect_list(hot_key)
        ).first()
        hot_hashes = {
            tuple(keys): [row.hash for row in hot_keys if row.key_set == index]
            for index, keys in enumerate(key_sets)
        }
        return cls(
            math.ceil(hash_count / len(key_sets) / _SAMPLES_PER_TASK), hot_hashes
        )

    def unbuffered(self, spark: SparkSession) -> "Spread":
        """Use fewer, larger tasks if that avoids a spill, for transforms that do not fan out rows.

        Up to the bypass merge threshold, Spark writes shuffle output directly to disk. Above it, each
        map task buffers its rows first, so a full Parquet split spills and is written to disk twice.
        """
        threshold = int(
            spark.sparkContext.getConf().get(_BYPASS_MERGE_THRESHOLD_KEY, "200")
        )
        return (
            replace(self, tasks=threshold)
            if threshold < self.tasks <= threshold * _MAX_SKEW_FACTOR
            else self
        )

    def has_hot(self, keys: Sequence[str]) -> bool:
        return bool(self.hot_hashes[tuple(keys)])

    def is_hot(self, keys: Sequence[str]) -> Column:
        return xxhash64(*keys).isin(self.hot_hashes[tuple(keys)])

    def reduce(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        place_by: Sequence[str] = (),
    ) -> DataFrame:
        """Compute ``transform(rows)``, which must process each ``keys`` group independently.

        Rows are repartitioned by ``keys``, or by ``place_by``, whose columns the keys must determine.
        """
        spark = rows.sparkSession
        partition_args = place_by or keys
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Omit the count for small tables so adaptive query execution can coalesce partitions.
        if self.tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism):
            partition_args = [self.tasks, *partition_args]
        if not self.has_hot(keys):
            return transform(rows.repartition(*partition_args))
        is_hot = self.is_hot(keys)
        return transform(rows.filter(~is_hot).repartition(*partition_args)).union(
            transform(rows.filter(is_hot))
        )
