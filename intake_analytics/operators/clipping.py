"""Sigma clipping: iteratively remove outliers from each group until convergence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
)

from intake_analytics.operators.joins import lookup
from intake_analytics.sources.scratch import materialize

VALUES_PER_TASK = 200_000
# Retain values exactly on the threshold, even if floating-point error puts them just beyond it.
_ROUNDING_TOLERANCE = 1 + 1e-12
_RESULT_SCHEMA = (
    "key string, entries bigint, kept bigint, mean double, low double, high double"
)


def clip_outliers(
    df: DataFrame,
    key_col: str,
    value_col: str,
    sigmas: float = 3,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return ``entries``, ``kept`` and the clipped ``mean``, ``low`` and ``high`` per string key.

    Each iteration drops values more than ``sigmas`` sample standard deviations from the mean of the
    remaining values. Rows are first aggregated into a histogram. Keys with at most
    ``values_per_task`` distinct values are clipped in memory within one task; larger keys require
    a Spark aggregation per iteration.
    """
    histogram = materialize(
        df.select(col(key_col).alias("key"), col(value_col).alias("value"))
        .dropna()
        .groupBy("key", "value")
        .agg(F.count("*").alias("weight"))
    )
    large_keys = lookup(
        histogram.groupBy("key").count().filter(col("count") > values_per_task)
    )
    threshold = sigmas * _ROUNDING_TOLERANCE
    clipped = _clip_in_memory(histogram.join(large_keys, "key", "left_anti"), threshold)
    if not large_keys.isEmpty():
        large_key_histogram = histogram.join(large_keys, "key", "left_semi")
        clipped = clipped.union(_clip_distributed(large_key_histogram, threshold))
    return clipped.withColumnRenamed("key", key_col)


def _clip_in_memory(histogram: DataFrame, sigmas: float) -> DataFrame:
    def clip_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        bins = batch["bins"]
        group_ids = bins.value_parent_indices().to_numpy()
        starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
        values, weights = (
            bins.flatten().field(name).to_numpy() for name in ("value", "weight")
        )
        total_counts = np.add.reduceat(weights, starts)
        while True:
            inlier_counts = np.add.reduceat(weights, starts)
            mean = np.add.reduceat(weights * values, starts) / inlier_counts
            squared_deviations = np.where(weights > 0, values - mean[group_ids], 0) ** 2
            variance = np.add.reduceat(
                weights * squared_deviations, starts
            ) / np.maximum(inlier_counts - 1, 1)
            is_outlier = squared_deviations > sigmas**2 * variance[group_ids]
            if not is_outlier.any():
                break
            weights = np.where(is_outlier, 0, weights)
        low = np.minimum.reduceat(np.where(weights > 0, values, np.inf), starts)
        high = np.maximum.reduceat(np.where(weights > 0, values, -np.inf), starts)
        stats = {
            "entries": total_counts,
            "kept": inlier_counts,
            "mean": mean,
            "low": low,
            "high": high,
        }
        return pa.record_batch({"key": batch["key"], **stats})

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(clip_batch, batches)

    bins = sort_array(collect_list(struct("value", "weight")))
    return (
        histogram.groupBy("key")
        .agg(bins.alias("bins"))
        .mapInArrow(clip_batches, _RESULT_SCHEMA)
    )


def _clip_distributed(histogram: DataFrame, sigmas: float) -> DataFrame:
    # A key's inliers are the values between ``low`` and ``high`` and within ``reach`` of ``mean``.
    value = col("value")
    weight = col("weight")
    count = F.sum("weight")
    mean = col("mean")
    max_deviation = col("reach")
    stats = lookup(
        histogram.groupBy("key").agg(
            count.alias("entries"),
            (F.sum(weight * value) / count).alias("mean"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            lit(float("inf")).alias("reach"),
        )
    )
    while True:
        is_inlier = value.between(col("low"), col("high")) & (
            F.abs(value - mean) <= max_deviation
        )
        inliers = (
            histogram.join(stats, "key")
            .filter(is_inlier)
            .select(*histogram.columns, "entries")
        )
        means = lookup(
            inliers.groupBy("key").agg((F.sum(weight * value) / count).alias("mean"))
        )
        variance = F.sum(weight * (value - mean) ** 2) / greatest(count - 1, lit(1))
        stats = lookup(
            inliers.join(means, "key")
            .groupBy("key", "entries", "mean")
            .agg(
                count.alias("kept"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
                (sqrt(variance) * sigmas).alias("reach"),
            )
        )
        if stats.filter(
            greatest(mean - col("low"), col("high") - mean) > max_deviation
        ).isEmpty():
            return stats.select("key", "entries", "kept", "mean", "low", "high")
