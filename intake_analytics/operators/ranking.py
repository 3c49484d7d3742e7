"""Exact ranks and medians within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, log1p, signum

from intake_analytics.functions.numeric import exact_mean
from intake_analytics.operators.joins import join_null_safe

# Buckets are log-scaled: each is about 1.6% wider than the previous one.
_BUCKETS_PER_LOG_UNIT = 64


def value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute ``rows_below``, ``rows_at`` and ``group_rows`` for each group and non-null value.

    Rows are aggregated into a histogram, whose cumulative sum is computed at two levels: across a
    group's value buckets and within each bucket. For values with a fixed number of decimals, neither
    level grows with the row count. For pre-aggregated input, ``weight`` names the count column.
    """
    bucket = signum(value_col) * floor(log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)
    histogram_df = (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg((F.sum(weight) if weight else count("*")).alias("rows_at"))
        .withColumn("_band", bucket.cast("long"))
    )
    group_window = Window.partitionBy(*group_cols)
    buckets_df = (
        histogram_df.groupBy(*group_cols, "_band")
        .agg(F.sum("rows_at").alias("_rows"))
        .withColumn(
            "_below", F.sum("_rows").over(group_window.orderBy("_band")) - col("_rows")
        )
        .withColumn("group_rows", F.sum("_rows").over(group_window))
    )
    bucket_cumsum = F.sum("rows_at").over(
        Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    )
    rows_below = col("_below") + bucket_cumsum - col("rows_at")
    return join_null_safe(histogram_df, buckets_df, [*group_cols, "_band"]).select(
        *group_cols, value_col, rows_below.alias("rows_below"), "rows_at", "group_rows"
    )


def exact_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Return the median of each group with non-null values, averaging the middle two if needed."""
    rows_below = col("rows_below")
    group_size = col("group_rows")
    is_middle_value = (2 * rows_below <= group_size) & (
        2 * (rows_below + col("rows_at")) >= group_size
    )
    return (
        value_ranks(df, group_cols, value_col, weight)
        .filter(is_middle_value)
        .groupBy(*group_cols)
        .agg(exact_mean(value_col).alias(output_col))
    )
