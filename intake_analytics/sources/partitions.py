"""Helpers for partitioned writes, finding affected partitions and partition pruning.

Partition values are strings, as in directory names: an outlier date may exceed Python's range.
"""

from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from intake_analytics.functions.columns import ColumnOrName, as_column

Partitions = set[str | None]

MAX_OPEN_FILES_PER_TASK = 16
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_running_writes: Counter[SparkSession] = Counter()
_running_writes_lock = Lock()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so that partitioned writes in the block skip the sort.

    By default Spark sorts a task's entire input, which does not fit in memory for a Parquet split.
    A task that reaches ``MAX_OPEN_FILES_PER_TASK`` partitions still sorts its remaining rows. An
    existing session limit is respected; otherwise the setting is unset when the last block exits.
    """
    with _running_writes_lock:
        owns_conf = (
            spark in _running_writes
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if owns_conf:
            spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES_PER_TASK)
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _running_writes_lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)


def get_partition_values(df: DataFrame, partition_expr: ColumnOrName) -> Partitions:
    """Return the distinct values of a partition expression, such as a week or a bucket."""
    values_df = df.select(as_column(partition_expr).alias("value")).distinct()
    return {
        value for (value,) in values_df.select(col("value").cast("string")).collect()
    }


def build_partition_filter(column: str, values: Collection) -> Column:
    """Build a predicate matching the given partitions; ``None`` matches the null partition."""
    matches = (
        col(column)
        .cast("string")
        .isin([str(value) for value in values if value is not None])
    )
    return matches | isnull(column) if None in values else matches


def parse_partition_value(dir_name: str) -> str | None:
    """Parse the partition value from a Hive-style directory name."""
    value = unquote(dir_name.partition("=")[2])
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value
