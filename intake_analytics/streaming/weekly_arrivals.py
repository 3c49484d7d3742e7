"""Streaming version of the weekly pipeline that processes each upload once, on arrival.

An upload is an ``upload_date=yyyy-MM-dd`` directory of Parquet or ``.csv`` files. The sender
moves the complete directory into the inbox.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from intake_analytics.concurrency import run_concurrently
from intake_analytics.plans.history.foodlog import upload_dates
from intake_analytics.plans.weekly import run, tables
from intake_analytics.plans.weekly.cleaning import clean_foodlog, clean_members
from intake_analytics.plans.weekly.ingestion import (
    open_delivery,
    report_rejected_files,
    cast_delivery_rows,
)
from intake_analytics.plans.weekly.progress import writing
from intake_analytics.plans.weekly.report import (
    build_insights,
    build_report,
    get_run_timestamp,
)
from intake_analytics.schemas import DATE, FOODLOG_SCHEMA, schema
from intake_analytics.sources.deliveries import find_rejected_parquet_files
from intake_analytics.sources.filesystem import SharedPath
from intake_analytics.sources.scratch import materialize
from intake_analytics.sources.store import Store, Table
from intake_analytics.streaming.runner import run_stream

INSIGHTS_BY_UPLOAD = Table(
    "analytics",
    "insights_by_upload",
    schema(schema(upload_date=DATE), tables.INSIGHTS.schema),
    partition_by="upload_date",
)
QUARANTINE_BY_UPLOAD = Table(
    "quarantine",
    "lines_by_upload",
    schema(tables.REJECTED_LINES_SCHEMA, upload_date=DATE),
    partition_by="upload_date",
)

_FILES_SCHEMA = "path string, modificationTime timestamp, length long, content binary, upload_date date"


def process_uploads(
    store: Store,
    members: DataFrame,
    inbox_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Compute insights for each upload separately, oldest first, using the raw ``members``.

    Insights are retained for every upload, while the store's layers hold only the latest one. An
    upload with a missing column fails the stream until it is fixed.
    """
    staged_members = materialize(clean_members(members))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        completed_dates = get_completed_uploads(store)
        pending_dates = set(upload_dates(batch_df)) - completed_dates
        for upload_date in sorted(pending_dates):
            upload_df = _load_upload(store, inbox_dir, upload_date)
            if upload_date == max(pending_dates | completed_dates):
                insights = _write_layers(
                    store, members, upload_df, f"upload {upload_date}"
                )
            else:
                insights = _compute_upload_insights(staged_members, upload_df)
            _overwrite_upload_partition(
                store, INSIGHTS_BY_UPLOAD, insights, upload_date
            )
            store.marker(f"uploads/{upload_date}").write_text("finished")

    # The stream only discovers new uploads; each upload's rows are read from its own directory.
    files = (
        store.spark.readStream.format("binaryFile")
        .schema(_FILES_SCHEMA)
        .load(inbox_dir)
    )
    run_stream(
        files.select("upload_date").dropna(),
        store,
        "weekly_arrivals",
        process_batch,
        every=trigger_interval,
    )


def get_completed_uploads(store: Store) -> set[date]:
    """Return the dates of uploads whose outputs are fully written."""
    return {date.fromisoformat(name) for name in store.marker("uploads").child_names()}


def _load_upload(store: Store, inbox_dir: str, upload_date: date) -> DataFrame:
    """Validate an upload's columns, quarantine malformed CSV lines and return the typed rows."""
    path = f"{inbox_dir}/upload_date={upload_date}"
    if not any(
        name.endswith(".csv") for name in SharedPath(store.spark, path).child_names()
    ):
        return _read_parquet(store.spark, path)
    delivery = open_delivery(store.spark, tables.FOODLOG_FEED, path, strict=True)
    _overwrite_upload_partition(
        store, QUARANTINE_BY_UPLOAD, delivery.rejected_lines(), upload_date
    )
    return cast_delivery_rows(delivery)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    report_rejected_files(
        tables.FOODLOG_FEED,
        find_rejected_parquet_files(spark, path, FOODLOG_SCHEMA),
        strict=True,
    )
    return spark.read.schema(FOODLOG_SCHEMA).parquet(path)


def _write_layers(
    store: Store, members: DataFrame, upload_df: DataFrame, origin: str
) -> DataFrame:
    with writing(store, tables.LAYERS["raw"], origin):
        run_concurrently(
            store.spark,
            lambda: store.replace(
                tables.RAW_MEMBERS, members.to(tables.RAW_MEMBERS.schema)
            ),
            lambda: store.replace(
                tables.RAW_FOODLOG, upload_df.to(tables.RAW_FOODLOG.schema)
            ),
        )
    run.build_staging_layer(store)
    run.build_analytics_layer(store)
    return store.read(tables.INSIGHTS)


def _compute_upload_insights(
    staged_members: DataFrame, upload_df: DataFrame
) -> DataFrame:
    """Compute insights without writing layers that a newer upload would immediately overwrite."""
    run_timestamp = get_run_timestamp()
    return build_insights(
        build_report(staged_members, clean_foodlog(upload_df), run_timestamp),
        run_timestamp,
    )


def _overwrite_upload_partition(
    store: Store, table: Table, df: DataFrame, upload_date: date
) -> None:
    store.replace_partitions(
        table, df.withColumn("upload_date", lit(upload_date)), [upload_date]
    )
