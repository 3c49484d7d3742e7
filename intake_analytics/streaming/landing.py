"""Exactly-once streaming ingestion of food log CSV files into a raw landing table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from intake_analytics.plans.weekly.ingestion import (
    report_rejected_files,
    cast_delivery_rows,
)
from intake_analytics.plans.weekly.tables import (
    FOODLOG_FEED,
    RAW_FOODLOG,
    REJECTED_LINES_SCHEMA,
)
from intake_analytics.schemas import LONG, STRING, schema
from intake_analytics.sources.deliveries import Delivery, select_lines_with_location
from intake_analytics.sources.store import Store, Table
from intake_analytics.streaming.runner import run_stream

LANDING = Table(
    "raw",
    "foodlog_landing",
    schema(schema(file=STRING, file_id=LONG), RAW_FOODLOG.schema),
)
LANDING_QUARANTINE = Table("quarantine", "foodlog_landing", REJECTED_LINES_SCHEMA)


def ingest_files(store: Store, input_dir: str, every: str | None = None) -> None:
    """Parse each new CSV file under ``input_dir`` and append its typed rows to the landing table.

    Rows record their source ``file``, plus its ``file_id`` if it is in a ``file_id=<n>`` directory.
    Rejected files and malformed lines are quarantined without failing the stream.
    """
    file_id = regexp_extract("file", r"/file_id=(-?\d+)/", 1).try_cast("long")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery = Delivery.from_text(batch_df, FOODLOG_FEED.schema)
        report_rejected_files(FOODLOG_FEED, delivery.refused_files())
        store.append(
            LANDING,
            cast_delivery_rows(delivery).withColumn("file_id", file_id),
            batch_id,
        )
        store.append(LANDING_QUARANTINE, delivery.rejected_lines(), batch_id)

    raw_lines = store.spark.readStream.text(
        input_dir, lineSep="\n", recursiveFileLookup=True
    )
    run_stream(
        select_lines_with_location(raw_lines),
        store,
        "landing",
        process_batch,
        every=every,
    )
