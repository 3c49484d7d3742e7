"""Deterministic deduplication: keep one row per key, regardless of input order.

Each operator is an aggregation, so duplicates are combined map-side before the shuffle and a
heavily duplicated key costs no more than any other.

This requires sorting each task's entire input. For large materialized tables with few duplicates,
pass ``mostly_unique`` to scan the keys first and pre-aggregate only the hot ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from intake_analytics.functions.columns import move_to_front
from intake_analytics.operators.spreading import Spread


def deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    first: Sequence[str] = (),
    also: Sequence[Column] = (),
    *,
    mostly_unique: bool = False,
) -> DataFrame:
    """Keep the smallest row per key, ordered by ``first``, then the other columns in schema order.

    Nulls sort last, and null keys compare equal. ``also`` adds aggregates over all rows of a key.
    """
    order_cols = [
        name for name in move_to_front(first, rows.columns) if name not in keys
    ]
    sort_key = struct(
        *(expr for name in order_cols for expr in (isnull(name), col(name)))
    )
    return _deduplicate_by_aggregate(rows, keys, F.min(sort_key), also, mostly_unique)


def keep_latest(
    rows: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    *,
    mostly_unique: bool = False,
) -> DataFrame:
    """Keep the latest row per key by the ``version`` columns, treating null as the oldest."""
    order_cols = [
        name for name in move_to_front(version, rows.columns) if name not in keys
    ]
    return _deduplicate_by_aggregate(
        rows, keys, F.max(struct(*order_cols)), (), mostly_unique
    )


def deduplicate_new_keys(
    rows: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    first: Sequence[str] = (),
    *,
    mostly_unique: bool = False,
) -> DataFrame:
    """Apply ``deduplicate`` and drop keys already in ``existing``, using a single shuffle."""
    candidates = rows.withColumn("_unseen", lit(True)).unionByName(
        existing.select(*keys, lit(False).alias("_unseen")), allowMissingColumns=True
    )
    deduplicated = deduplicate(
        candidates, keys, ["_unseen", *first], mostly_unique=mostly_unique
    )
    return deduplicated.filter("_unseen").drop("_unseen")


def group_by_with_hash(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` with a leading ``_hash`` column to speed up string or struct aggregates.

    Spark uses sort-based aggregation for these types and compares an 8-byte prefix first. Ids share
    that prefix, so the hash avoids most full comparisons and cuts run time by about a third. Its
    upper 32 bits depend only on the first key, so that key's rows stay adjacent and compress well.
    """
    key_hash = xxhash64(keys[0]).bitwiseXOR(shiftrightunsigned(xxhash64(*keys), 32))
    return rows.groupBy(key_hash.alias("_hash"), *keys)


def _aggregate_skew_aware(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate with bounded task sizes, partitioning by the first key and salting hot keys.

    Downstream aggregations on that key, such as daily totals per user, can then be reduced
    map-side before their own shuffle.
    """
    spread = Spread.of(rows, keys[:1], keys).unbuffered(rows.sparkSession)
    # Spark drops a constant salt from the grouping but not the partitioning, adding a shuffle.
    salt_cols = ["_salt"] if spread.has_hot(keys[:1]) else []
    return spread.reduce(
        rows.withColumn(
            "_salt", when(spread.is_hot(keys[:1]), F.hash(*keys)).otherwise(0)
        ),
        keys,
        lambda df: group_by_with_hash(df, [*keys, *salt_cols])
        .agg(*aggregates)
        .drop("_salt"),
        place_by=[keys[0], *salt_cols],
    )


def _deduplicate_by_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    row_agg: Column,
    also: Sequence[Column],
    mostly_unique: bool,
) -> DataFrame:
    if mostly_unique:
        aggregated = _aggregate_skew_aware(rows, keys, row_agg.alias("_kept"), *also)
    else:
        aggregated = group_by_with_hash(rows, keys).agg(row_agg.alias("_kept"), *also)
    output_cols = [name if name in keys else f"_kept.{name}" for name in rows.columns]
    return aggregated.select(
        *output_cols, *aggregated.drop("_hash", "_kept", *keys).columns
    )
