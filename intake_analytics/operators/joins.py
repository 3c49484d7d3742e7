"""Join utilities that handle key skew."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    last,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from intake_analytics.sources.filesystem import SharedPath
from intake_analytics.sources.scratch import materialize, create_scratch_folder

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 16 * 2**20
ROWS_PER_SALT = 1_000_000


def lookup(rows: DataFrame) -> DataFrame:
    """Prepare the small side of a join whose other side may have hot keys.

    The rows are materialized, then broadcast if within the row and byte limits. Otherwise the join
    shuffles the materialized table, which lets adaptive query execution split skewed partitions.
    """
    folder = create_scratch_folder(rows.sparkSession, "lookup")
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count("*").alias("rows")), folder
    )
    size_bytes = SharedPath(rows.sparkSession, folder).size()
    can_broadcast = (
        observation.get["rows"] <= BROADCAST_ROWS and size_bytes <= BROADCAST_BYTES
    )
    return broadcast(materialized_df) if can_broadcast else materialized_df


def splittable(aggregate: DataFrame) -> DataFrame:
    """Rebalance an aggregate that grows with the data before a skewed join on its grouping key.

    Without the hint, the join would reuse the aggregate's partitioning, and adaptive query execution
    splits a skewed partition only if both sides are shuffled for the join itself.
    """
    return aggregate.hint("rebalance")


@dataclass(frozen=True)
class PartitionedCache:
    """Cached rows partitioned by salted ``key``; call it to join a DataFrame with one row per key."""

    placed: DataFrame
    key: str
    hot: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.placed.drop("_salt")

    def __call__(self, other_df: DataFrame) -> DataFrame:
        all_salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
        replicated_df = other_df.join(self.hot, self.key, "left").withColumn(
            "_salt", all_salts
        )
        return self.placed.join(replicated_df, [self.key, "_salt"]).drop(
            "_salt", "_salts"
        )


@contextmanager
def laid_out(rows: DataFrame, key: str) -> Iterator[PartitionedCache]:
    """Partition and cache distinct, materialized rows for repeated many-to-one joins on ``key``.

    The rows are shuffled and sorted once, with hot keys salted, and cached until the context exits.
    Lost partitions are recomputed from the stored table. Each join shuffles only its other side.
    """
    salt_counts_df = rows.groupBy(key).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys_df = lookup(salt_counts_df.filter(col("_salts") > 1))
    num_salts = coalesce("_salts", lit(1))
    hashed_df = rows.join(hot_keys_df, key, "left").withColumn(
        "_salt", xxhash64(*rows.columns)
    )
    salted_df = hashed_df.withColumn("_salt", pmod("_salt", num_salts)).drop("_salts")
    salted_df = (
        salted_df.repartition(key, "_salt").sortWithinPartitions(key, "_salt").persist()
    )
    try:
        # Populate the cache now: the planner only sees its partitioning once it is materialized.
        salted_df.count()
        yield PartitionedCache(salted_df, key, hot_keys_df)
    finally:
        salted_df.unpersist()


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_as_of(
    days: DataFrame, states: DataFrame, key: str, day: str, since: str
) -> DataFrame:
    """Join each row of ``days`` to its key's latest state with ``since`` on or before ``day``.

    The inputs are unioned and forward-filled to avoid a range join. Each input must have at most
    one row per key and date, so window size is bounded by the number of dates.
    """
    payload = struct(*(name for name in states.columns if name != key))
    changes_df = states.select(key, col(since).alias(day), payload.alias("_change"))
    timeline_df = days.unionByName(changes_df, allowMissingColumns=True)
    is_day_row = isnull("_change")
    window = (
        Window.partitionBy(key)
        .orderBy(day, is_day_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline_df.withColumn("_state", last("_change", ignorenulls=True).over(window))
        .filter(is_day_row)
        .select(*days.columns, "_state.*")
    )
