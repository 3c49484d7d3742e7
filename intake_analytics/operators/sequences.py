"""Per-key lag and lead operations, bucketed by time to distribute each key across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    sequence,
    when,
)

from intake_analytics.functions.dates import epoch_seconds

_GAPS_PER_BUCKET = 30


def find_events_within_gap(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: int, carry: str
) -> DataFrame:
    """Return rows whose integer ``time_col`` is within ``max_gap`` of their key's previous row.

    Adds ``gap`` and ``previous_<carry>``; ``carry`` is also the tiebreaker for equal times. Rows near
    the end of a bucket are replicated into the next one, where they serve only as predecessors.
    """
    bucket_width = max(max_gap, 1) * _GAPS_PER_BUCKET
    event_bucket, last_bucket = (
        floor((col(time_col) + shift) / bucket_width) for shift in (0, max_gap)
    )
    window = Window.partitionBy(*keys, "_bucket").orderBy(
        time_col, asc_nulls_last(carry)
    )
    lag_columns = {
        f"previous_{carry}": lag(carry).over(window),
        "gap": col(time_col) - lag(time_col).over(window),
    }
    return (
        df.withColumn("_bucket", explode(sequence(event_bucket, last_bucket)))
        .withColumns(lag_columns)
        .filter((col("_bucket") == event_bucket) & (col("gap") <= max_gap))
        .drop("_bucket")
    )


def with_next_timestamp(
    df: DataFrame, key_col: str, time_col: str, output_col: str
) -> DataFrame:
    """Add the key's next timestamp. Timestamps must be unique per key, and nulls sort first.

    The first window is partitioned by key and minute. Only each minute's first and last rows then
    share a key-wide partition, so both windows are bounded by time even for hot keys.
    """
    minute = floor(epoch_seconds(time_col) / 60)
    minute_window = Window.partitionBy(key_col, minute).orderBy(time_col)
    prev_time = lag(time_col).over(minute_window)
    next_time = lead(time_col).over(minute_window)
    interior_minute = when(prev_time.isNotNull() & next_time.isNotNull(), minute)
    boundary_window = Window.partitionBy(key_col, "_inside").orderBy(time_col)
    return (
        df.withColumns({output_col: next_time, "_inside": interior_minute})
        .withColumn(
            output_col, coalesce(output_col, lead(time_col).over(boundary_window))
        )
        .drop("_inside")
    )
