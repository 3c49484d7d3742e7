"""Deterministic, exact-size sampling without replacement.

Rows with the lowest uniform 64-bit sort keys are selected. Only a candidate set slightly larger
than the sample is sorted (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, sqrt

from intake_analytics.functions.draws import to_unit_interval
from intake_analytics.operators.joins import join_null_safe, lookup
from intake_analytics.operators.numbering import add_row_numbers


def sample_rows(
    df: DataFrame, random_col: str, fraction: float, row_count: int | None = None
) -> DataFrame:
    """Sample ``fraction`` of the rows, rounded down, and number them in ``draw_no``.

    Pass ``row_count`` if it is known, to avoid an extra pass to count the input.
    """
    row_count = df.count() if row_count is None else row_count
    sample_size = math.floor(_exact_fraction(fraction) * row_count)
    candidates_df = df.filter(
        _is_sample_candidate(random_col, lit(sample_size), lit(row_count))
    )
    return add_row_numbers(candidates_df, [random_col], "draw_no").filter(
        col("draw_no") <= sample_size
    )


def sample_stratified(
    df: DataFrame, strata_cols: Sequence[str], random_col: str, fraction: float
) -> DataFrame:
    """Sample ``fraction`` of each stratum, rounded up.

    Adds ``draw_no`` within the stratum, ``stratum_rows`` and ``stratum_draws``.
    """
    sizes_df = (
        df.groupBy(*strata_cols)
        .agg(count("*").alias("stratum_rows"))
        .withColumn(
            "stratum_draws",
            ceil(col("stratum_rows") * _exact_fraction(fraction)).cast("long"),
        )
    )
    candidates_df = join_null_safe(df, lookup(sizes_df), strata_cols).filter(
        _is_sample_candidate(random_col, col("stratum_draws"), col("stratum_rows"))
    )
    numbered_df = add_row_numbers(
        candidates_df, [*strata_cols, random_col], "_position"
    )
    offsets_df = numbered_df.groupBy(*strata_cols).agg(
        F.min("_position").alias("_start")
    )
    return (
        join_null_safe(numbered_df, lookup(offsets_df), strata_cols)
        .withColumn("draw_no", col("_position") - col("_start") + 1)
        .filter(col("draw_no") <= col("stratum_draws"))
        .drop("_position", "_start")
    )


def _is_sample_candidate(
    random_col: str, sample_size: Column, row_count: Column
) -> Column:
    # By the Chernoff bound, fewer than ``sample_size`` rows pass with probability below 1e-21.
    return (
        to_unit_interval(col(random_col)) * row_count
        < sample_size + 10 * sqrt(sample_size) + 100
    )


def _exact_fraction(fraction: float) -> Decimal:
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    return Decimal(str(fraction))
