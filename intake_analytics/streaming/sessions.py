"""Sessionization of each user's submissions into eating sessions, split at gaps over 30 minutes.

Spark's ``session_window`` would send all rows of a shared account to one skewed task, and needs a
watermark to evict state. Instead, submissions are pre-aggregated into 30-minute slots. A slot never
spans two sessions, and the number of slots per user is bounded by the time range.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    floor,
    lag,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from intake_analytics.functions.columns import with_pushdown_barrier
from intake_analytics.functions.dates import epoch_seconds, parse_timestamp, week_start
from intake_analytics.operators.upsert import read_affected_rows
from intake_analytics.schemas import DATE, LONG, STRING, TIMESTAMP, schema
from intake_analytics.sources.scratch import materialize
from intake_analytics.sources.store import Store, Table
from intake_analytics.sources.tables import stream_table
from intake_analytics.streaming.runner import run_stream

SESSION_GAP = timedelta(minutes=30)
SESSION_KEY = ("user_id", "session_start", "week_start")

ACTIVITY = Table(
    "live",
    "eating_activity",
    schema(
        user_id=STRING,
        slot=LONG,
        food_item=STRING,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        submissions=LONG,
        week_start=DATE,
    ),
    partition_by="week_start",
)


def _merge_session_versions(versions: DataFrame) -> DataFrame:
    """Merge session versions by max, as sessions only grow. Zero submissions marks a tombstone."""
    max_aggs = (
        F.max(name).alias(name) for name in ("session_end", "submissions", "foods")
    )
    not_deleted = (F.min("submissions") > 0).alias("stands")
    return versions.groupBy(*SESSION_KEY).agg(*max_aggs, not_deleted).filter("stands")


# A session that spans weeks has a null ``week_start``, so late rows from any week can match it.
SESSIONS = Table(
    "live",
    "eating_sessions",
    schema(
        user_id=STRING,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        submissions=LONG,
        foods=LONG,
        week_start=DATE,
    ),
    partition_by="week_start",
    merge=_merge_session_versions,
)


def summarize_activity(submissions: DataFrame) -> DataFrame:
    """Aggregate submissions by user, slot and food, dropping rows without a user or valid time."""
    event_time = col("time")
    return (
        submissions.withColumn(
            "time", with_pushdown_barrier(parse_timestamp("timestamp"))
        )
        .dropna(subset=["user_id", "time"])
        .groupBy("user_id", _get_time_slot(event_time).alias("slot"), "food_item")
        .agg(
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
            count("*").alias("submissions"),
        )
        .withColumn("week_start", _get_timestamp_week_start(col("first_at")))
    )


def sessionize_activity(activity: DataFrame) -> DataFrame:
    """Group ``summarize_activity`` rows into sessions, combining a slot's partial aggregates."""
    first_week, last_week = (
        _get_timestamp_week_start(col(name))
        for name in ("session_start", "session_end")
    )
    window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = col("first_at") <= lag("last_at").over(window) + _gap()
    slots = (
        activity.groupBy("user_id", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opening", when(is_same_session, None).otherwise(col("first_at")))
        .select("user_id", "slot", F.max("opening").over(window).alias("session_start"))
    )
    return (
        activity.join(slots, ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("submissions").alias("submissions"),
            count_distinct("food_item").alias("foods"),
        )
        .withColumn("week_start", when(first_week == last_week, first_week))
    )


def keep_sessions_current(
    store: Store, submissions: DataFrame, every: str | None = None
) -> None:
    """Maintain the sessions table from a stream; late rows may extend or merge stored sessions."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(
            ACTIVITY,
            summarize_activity(batch_df).hint("rebalance", "week_start"),
            batch_id,
        )
        store.compact(SESSIONS, batch_id)
        changed_sessions = _compute_changed_sessions(store, batch_id)
        store.append(
            SESSIONS, changed_sessions.hint("rebalance", "week_start"), batch_id
        )

    run_stream(submissions, store, SESSIONS.name, process_batch, every=every)


def stream_eating_sessions(
    spark: SparkSession,
    sf_dir: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream submissions and maintain a stored table of each user's eating sessions.

    Returns that table: one row per session with its start, end, and counts of submissions and
    distinct foods.
    """
    store = store or Store.scratch(spark)
    keep_sessions_current(store, stream_table(spark, sf_dir, "foodlog_week"), every)
    return store.read_or_empty(SESSIONS).drop("week_start")


def _compute_changed_sessions(store: Store, batch_id: int) -> DataFrame:
    """Recompute sessions in or adjacent to the batch's slots; return changes and tombstones."""
    slot = col("slot")
    new_activity = store.read_batch(ACTIVITY, batch_id)
    nearby_slots = new_activity.select(
        "user_id", explode(sequence(slot - 1, slot + 1)).alias("slot")
    )
    lookup_keys = nearby_slots.withColumn(
        "week_start", explode(array(_get_slot_week_start(), lit(None)))
    )
    first_slot, last_slot = (
        _get_time_slot(col(name)) for name in ("session_start", "session_end")
    )
    session_slots = explode(sequence(first_slot, last_slot))
    affected_sessions = materialize(
        read_affected_rows(
            store, SESSIONS, lookup_keys, ["user_id", "week_start"], batch_id
        )
        .withColumn("slot", session_slots)
        .join(nearby_slots, ["user_id", "slot"], "left_semi")
        .drop("slot")
        .distinct()
    )
    affected_slots = affected_sessions.withColumn("slot", session_slots).withColumn(
        "week_start", _get_slot_week_start()
    )
    previous_activity = read_affected_rows(
        store, ACTIVITY, affected_slots, ["user_id", "slot"], batch_id
    )
    previous_counts = affected_sessions.select(
        *SESSION_KEY, col("submissions").alias("before")
    )
    value_cols = ("session_end", "submissions", "foods", "before")
    return (
        sessionize_activity(new_activity.union(previous_activity))
        .unionByName(previous_counts, allowMissingColumns=True)
        .groupBy(*SESSION_KEY)
        .agg(*(F.max(name).alias(name) for name in value_cols))
        .fillna(0, ["submissions", "before"])
        .filter(col("submissions") != col("before"))
    )


def _get_time_slot(timestamp: Column) -> Column:
    return floor(epoch_seconds(timestamp) / SESSION_GAP.total_seconds())


def _get_slot_week_start() -> Column:
    epoch_day = floor(col("slot") / (timedelta(days=1) / SESSION_GAP))
    return week_start(date_from_unix_date(epoch_day.cast("int")))


def _get_timestamp_week_start(timestamp: Column) -> Column:
    return week_start(timestamp.cast("date"))


def _gap() -> Column:
    return make_dt_interval(secs=lit(int(SESSION_GAP.total_seconds())))
