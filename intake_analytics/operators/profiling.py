"""Single-pass data profiling for any table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, isnull
from pyspark.sql.types import DoubleType, StructField

from intake_analytics.functions.numeric import rounded_percent


def missing_values(df: DataFrame) -> DataFrame:
    """Return ``null_count`` and ``null_pct`` for each ``column_name`` that has a null or NaN."""
    counts_df = df.agg(
        count("*").alias("_rows"),
        *(count_if(_is_missing(field)).alias(field.name) for field in df.schema),
    )
    null_pct = rounded_percent("null_count", "_rows", half_even=True)
    return (
        counts_df.unpivot("_rows", df.columns, "column_name", "null_count")
        .filter(col("null_count") > 0)
        .select("column_name", "null_count", null_pct.alias("null_pct"))
    )


def value_ranges(df: DataFrame) -> DataFrame:
    """Return one row with ``min_<column>`` and ``max_<column>`` for every column, ignoring nulls."""
    agg_funcs = {"min": F.min, "max": F.max}
    return df.agg(
        *(
            func(name).alias(f"{stat}_{name}")
            for name in df.columns
            for stat, func in agg_funcs.items()
        )
    )


def _is_missing(field: StructField) -> Column:
    is_null = isnull(field.name)
    return (
        is_null | isnan(field.name)
        if isinstance(field.dataType, DoubleType)
        else is_null
    )
