"""Streaming jobs built on the deduplicated entry history: clean entries, daily totals and alerts.

The history is unbounded, so it is stored in a table partitioned by week instead of Spark's state
store. Each micro-batch looks up only its own keys and writes only the rows that change.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, isnotnull

from intake_analytics.functions.numeric import exact_sum, apply_as_decimal
from intake_analytics.operators.dedup import keep_latest, deduplicate
from intake_analytics.operators.joins import lookup
from intake_analytics.operators.upsert import read_affected_rows
from intake_analytics.plans.history import foodlog
from intake_analytics.plans.history.weekly_status import deduplicate_user_targets
from intake_analytics.plans.weekly.report import get_staged_members
from intake_analytics.schemas import DATE, DOUBLE, MACRO_COLUMNS, LONG, STRING, schema
from intake_analytics.sources.scratch import materialize
from intake_analytics.sources.store import Store, Table
from intake_analytics.sources.tables import stream_table
from intake_analytics.streaming.runner import run_stream

DAY_KEY = ("user_id", "date")

CLEAN_ENTRIES = replace(foodlog.HISTORY, layer="live")
# A day's entry count only increases, so the version with the highest count is the latest.
LIVE_DAILY_TOTALS = Table(
    "live",
    "daily_totals",
    schema(foodlog.DAILY_TOTALS.schema, last_upload_date=DATE, week_start=DATE),
    partition_by="week_start",
    merge=partial(
        keep_latest,
        keys=[*DAY_KEY, "week_start"],
        version=["entries"],
        mostly_unique=True,
    ),
)
ALERTS = Table(
    "live",
    "over_target_alerts",
    schema(
        user_id=STRING,
        date=DATE,
        upload_date=DATE,
        calories_at_alert=DOUBLE,
        daily_calorie_target=LONG,
    ),
    partition_by="date",
)
ALERT_MARGIN_PCT = 10


def keep_entries_clean(
    store: Store, submissions: DataFrame, every: str | None = None
) -> None:
    """Clean, deduplicate and store streamed entries, no matter how late duplicates arrive."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        foodlog.insert_new_entries(store, batch_df, CLEAN_ENTRIES)

    run_stream(submissions, store, CLEAN_ENTRIES.name, process_batch, every=every)


def keep_daily_totals(
    store: Store, uploads: DataFrame, every: str | None = None
) -> None:
    """Upsert the daily totals affected by each upload in the stream."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert_changed_days(store, LIVE_DAILY_TOTALS, batch_df, batch_id)

    run_stream(uploads, store, LIVE_DAILY_TOTALS.name, process_batch, every=every)


def generate_alerts(
    store: Store, members: DataFrame, uploads: DataFrame, every: str | None = None
) -> None:
    """Append an alert when a member's daily calories first exceed their target plus the margin."""
    totals_table = replace(LIVE_DAILY_TOTALS, name="daily_totals_for_alerts")
    targets = lookup(deduplicate_user_targets(members).drop("goal"))
    excess = apply_as_decimal(
        lambda calories, target: calories * 100 - target * (100 + ALERT_MARGIN_PCT),
        "calories_at_alert",
        "daily_calorie_target",
    )
    renames = {"last_upload_date": "upload_date", "daily_calories": "calories_at_alert"}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert_changed_days(store, totals_table, batch_df, batch_id)
        totals = store.read_batch(totals_table, batch_id).filter(isnotnull("date"))
        breaches = (
            totals.withColumnsRenamed(renames)
            .join(targets, "user_id")
            .filter(excess > 0)
        )
        first_breaches = materialize(
            deduplicate(breaches.select("entries", *ALERTS.schema.names), DAY_KEY)
        )
        existing_alerts = read_affected_rows(
            store, ALERTS, first_breaches, DAY_KEY, batch_id
        )
        new_alerts = first_breaches.join(existing_alerts, list(DAY_KEY), "left_anti")
        store.append(ALERTS, new_alerts.hint("rebalance", "date"), batch_id)

    run_stream(uploads, store, ALERTS.name, process_batch, every=every)


def stream_clean_entries(
    spark: SparkSession,
    sf_dir: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream submissions, clean them and append each new entry to a stored table.

    Returns that table, with one row per entry. Deduplication keeps the first record to arrive, so
    rows never change once written.
    """
    store = store or Store.scratch(spark)
    keep_entries_clean(store, stream_table(spark, sf_dir, "foodlog_uploads"), every)
    detail_cols = (
        "date",
        "log_id",
        "meal_type",
        "calories",
        *MACRO_COLUMNS,
        "macro_mismatch",
        "upload_date",
    )
    return store.read_or_empty(CLEAN_ENTRIES).select(*foodlog.HISTORY_KEY, *detail_cols)


def stream_daily_totals(
    spark: SparkSession,
    sf_dir: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream uploads and maintain a stored table of daily totals per user.

    Returns that table. A late-arriving entry updates the totals for its meal date, and
    ``last_upload_date`` records the most recent update.
    """
    store = store or Store.scratch(spark)
    uploads = stream_table(spark, sf_dir, "foodlog_uploads", batch_bytes=None)
    keep_daily_totals(store, uploads, every)
    return store.read_or_empty(LIVE_DAILY_TOTALS).drop("week_start")


def stream_over_target_alerts(
    spark: SparkSession,
    sf_dir: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream uploads and store an alert when a member's daily calories exceed 110% of target.

    Returns at most one alert per member and date, with the date of the upload that triggered it
    and the running total at that point.
    """
    store = store or Store.scratch(spark)
    uploads = stream_table(spark, sf_dir, "foodlog_uploads", batch_bytes=None)
    generate_alerts(store, get_staged_members(spark, sf_dir), uploads, every)
    return store.read_or_empty(ALERTS)


def _upsert_changed_days(
    store: Store, totals_table: Table, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a version of a day's totals for each upload in the batch that adds an entry to it.

    Entries are merged and aggregated once per batch, regardless of how many uploads it contains.
    """
    history_table = replace(CLEAN_ENTRIES, name=f"entries_for_{totals_table.name}")
    foodlog.insert_new_entries(store, batch_df, history_table, batch_id)
    new_entries = store.read_batch(history_table, batch_id)
    increments = foodlog.aggregate_daily_totals(
        new_entries, "week_start", "upload_date"
    )

    store.compact(totals_table, batch_id)
    previous_totals = read_affected_rows(
        store, totals_table, new_entries, DAY_KEY, batch_id
    )
    window = Window.partitionBy("week_start", *DAY_KEY).orderBy(
        asc_nulls_first("upload_date")
    )
    running_totals = {
        "entries": F.sum("entries").over(window),
        "last_upload_date": F.max(coalesce("upload_date", "last_upload_date")).over(
            window
        ),
        **{name: exact_sum(name, window) for name in foodlog.DAILY_AMOUNTS},
    }
    combined = increments.unionByName(previous_totals, allowMissingColumns=True)
    # Share one shuffle between the window and the write, which needs few week partitions per task.
    versions = combined.repartitionByRange("week_start", "user_id").withColumns(
        running_totals
    )
    store.append(totals_table, versions.filter(isnotnull("upload_date")), batch_id)
