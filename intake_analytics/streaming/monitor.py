"""Hourly data quality monitoring of raw submissions, to detect app sync failures early."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from intake_analytics.functions.dates import hour_start, parse_timestamp
from intake_analytics.functions.numeric import finite, percent
from intake_analytics.plans.weekly.cleaning import is_raw_mismatch
from intake_analytics.schemas import NUTRIENT_COLUMNS, DOUBLE, LONG, TIMESTAMP, schema
from intake_analytics.sources.store import Store, Table
from intake_analytics.sources.tables import stream_table
from intake_analytics.streaming.runner import run_stream

HOURLY_QUALITY = Table(
    "live",
    "hourly_quality",
    schema(
        hour_start=TIMESTAMP,
        submissions=LONG,
        incomplete=LONG,
        mismatches=LONG,
        mismatch_pct=DOUBLE,
    ),
)


def compute_hourly_quality(submissions: DataFrame) -> DataFrame:
    """Count submissions per hour, including those with missing nutrients or calorie mismatches.

    Accepts batch or streaming input. Rows without a valid timestamp are grouped under a null hour.
    """
    is_incomplete = reduce(or_, (finite(name).isNull() for name in NUTRIENT_COLUMNS))
    return (
        submissions.withColumn("timestamp", parse_timestamp("timestamp"))
        .groupBy(hour_start("timestamp").alias("hour_start"))
        .agg(
            count("*").alias("submissions"),
            count_if(is_incomplete).alias("incomplete"),
            count_if(is_raw_mismatch()).alias("mismatches"),
        )
        .withColumn("mismatch_pct", percent("mismatches", "submissions"))
    )


def keep_hourly_quality(
    store: Store, submissions: DataFrame, every: str | None = None
) -> None:
    """Maintain hourly quality metrics for a stream. State and table hold one row per hour."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.replace(HOURLY_QUALITY, batch_df)

    metrics = compute_hourly_quality(submissions)
    run_stream(
        metrics,
        store,
        HOURLY_QUALITY.name,
        process_batch,
        every=every,
        output_mode="complete",
    )


def stream_mismatch_monitor(
    spark: SparkSession,
    sf_dir: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream raw submissions and maintain a stored table of hourly error rates.

    Returns that table. A spike in one hour suggests a faulty app release or a sync failure.
    """
    store = store or Store.scratch(spark)
    keep_hourly_quality(store, stream_table(spark, sf_dir, "foodlog_week"), every)
    return store.read_or_empty(HOURLY_QUALITY)
