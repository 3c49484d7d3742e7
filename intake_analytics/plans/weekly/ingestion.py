"""Ingest CSV deliveries into the raw layer: validate headers and cast values, without cleaning."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnull, struct

from intake_analytics.concurrency import run_concurrently
from intake_analytics.functions.csv_fields import is_null_marker, parse_value
from intake_analytics.plans.weekly.progress import writing
from intake_analytics.plans.weekly.tables import Feed
from intake_analytics.sources.deliveries import (
    Delivery,
    DeliveryError,
    describe_rejected_files,
)
from intake_analytics.sources.store import Store

logger = logging.getLogger(__name__)

# Maximum number of rejected files listed in an error message; all of them are still logged.
_MAX_FILES_IN_MESSAGE = 10


@dataclass(frozen=True)
class IngestSummary:
    """Metrics for one ingestion. The per-column mappings include only nonzero counts."""

    rows: int
    quarantined_lines: int
    null_values: dict[str, int]
    untyped_values: dict[str, int]


def report_rejected_files(
    feed: Feed, rejected_files: DataFrame, strict: bool = False
) -> None:
    """Log each rejected file and its missing columns, then raise if any exist and ``strict``."""
    examples, total = [], 0
    for total, description in enumerate(
        describe_rejected_files(rejected_files), start=1
    ):
        logger.warning("Refused %s file %s", feed.name, description)
        if total <= _MAX_FILES_IN_MESSAGE:
            examples.append(description)
    if total and strict:
        suffix = f"; and {total - len(examples)} more" if total > len(examples) else ""
        message = (
            f"Refused {total} of the {feed.name} files: {'; '.join(examples)}{suffix}"
        )
        raise DeliveryError(message, rejected_files)


def open_delivery(
    spark: SparkSession, feed: Feed, path: str, strict: bool = False
) -> Delivery:
    """Open the CSV file or folder at ``path`` and report any rejected files."""
    delivery = Delivery.from_folder(spark, path, feed.schema)
    report_rejected_files(feed, delivery.refused_files(), strict)
    return delivery


def cast_delivery_rows(delivery: Delivery) -> DataFrame:
    """Cast the delivery's valid lines to its schema, keeping the raw strings in ``texts``."""
    typed_columns = [
        parse_value(col(field.name), field.dataType).alias(field.name)
        for field in delivery.schema
    ]
    raw_values = struct(*delivery.schema.names).alias("texts")
    return delivery.texts().select("file", *typed_columns, "extra_columns", raw_values)


def load_delivery(store: Store, feed: Feed, delivery: Delivery) -> IngestSummary:
    """Overwrite the feed's raw and quarantine tables, and report nulls and cast failures."""
    null_counts = Observation()
    cast_failures = Observation()
    typed_rows = (
        cast_delivery_rows(delivery)
        .observe(
            null_counts,
            *(count_if(isnull(name)).alias(name) for name in feed.schema.names),
        )
        .observe(
            cast_failures,
            *(
                count_if(_is_cast_failure(name)).alias(name)
                for name in feed.numeric_columns
            ),
        )
    )
    row_count, quarantined_count = run_concurrently(
        store.spark,
        lambda: store.replace(feed.table, typed_rows),
        lambda: store.replace(feed.quarantine, delivery.rejected_lines()),
    )
    summary = IngestSummary(
        rows=row_count,
        quarantined_lines=quarantined_count,
        null_values={name: count for name, count in null_counts.get.items() if count},
        untyped_values={
            name: count for name, count in cast_failures.get.items() if count
        },
    )
    for name, count in summary.untyped_values.items():
        logger.warning(
            "%s.%s: %d values are no numbers and became null", feed.table, name, count
        )
    for name, count in summary.null_values.items():
        logger.info(
            "%s.%s: %d null (%.1f%%)", feed.table, name, count, 100 * count / row_count
        )
    return summary


def ingest(store: Store, feed: Feed, path: str, strict: bool = False) -> IngestSummary:
    """Load the CSV file or folder at ``path`` into the feed's raw table.

    Raises before writing if the delivery is missing or, with ``strict``, if any file is rejected.
    """
    delivery = open_delivery(store.spark, feed, path, strict)
    with writing(store, [feed.table], path):
        return load_delivery(store, feed, delivery)


def _is_cast_failure(name: str) -> Column:
    return isnull(name) & ~is_null_marker(col("texts")[name])
