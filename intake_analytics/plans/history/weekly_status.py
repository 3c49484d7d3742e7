"""Goal status by calendar week, with late-arriving entries assigned to the week they were eaten."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lead,
    lit,
    unix_date,
    when,
)

from intake_analytics.functions import compliance
from intake_analytics.functions.dates import count_distinct_days
from intake_analytics.functions.numeric import exact_sum, percent, round_half_away
from intake_analytics.operators.dedup import deduplicate
from intake_analytics.plans.history.foodlog import archived_entries, dated_entries
from intake_analytics.plans.weekly.report import (
    get_staged_members,
    weekly_status_columns,
)
from intake_analytics.schemas import DATE, DOUBLE, LONG, STRING, schema
from intake_analytics.sources.store import Store, Table
from intake_analytics.sources.tables import read_table

WEEKLY_STATUS = Table(
    "history",
    "weekly_status",
    schema(
        user_id=STRING,
        week_start=DATE,
        goal=STRING,
        daily_calorie_target=LONG,
        days_logged=LONG,
        weekly_calories=DOUBLE,
        weekly_calorie_delta=DOUBLE,
        goal_status=STRING,
    ),
    partition_by="week_start",
)


def deduplicate_user_targets(members: DataFrame) -> DataFrame:
    """Return one goal and target per user, keeping the staged row with the highest target."""
    targets = members.filter(isnotnull("user_id")).select(
        "user_id",
        (-col("daily_calorie_target")).alias("rank"),
        "goal",
        "daily_calorie_target",
    )
    return deduplicate(targets, ["user_id"], first=["rank", "goal"]).drop("rank")


def compute_weekly_status(
    members: DataFrame, entries: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute each member's intake and status for every week in which they have a dated entry.

    ``extra_aggs`` are additional aggregates over the week's entries.
    """
    weekly_totals = (
        dated_entries(entries)
        .groupBy("user_id", "week_start")
        .agg(
            count_distinct_days("date").alias("days_logged"),
            round_half_away(exact_sum("calories")).alias("weekly_calories"),
            *extra_aggs,
        )
    )
    return weekly_totals.join(deduplicate_user_targets(members), "user_id").withColumns(
        weekly_status_columns()
    )


def rebuild_weekly_status(
    store: Store, members: DataFrame, entries: DataFrame, week: date | None = None
) -> None:
    """Overwrite the weekly status table, or only the partition for ``week`` (a Monday) if given."""
    if week is None:
        store.replace(
            WEEKLY_STATUS,
            compute_weekly_status(members, entries).hint("rebalance", "week_start"),
        )
        return
    if week.weekday():
        raise ValueError(f"A week starts on a Monday, and {week} is none")
    statuses = compute_weekly_status(members, entries.filter(col("week_start") == week))
    store.replace_partitions(WEEKLY_STATUS, statuses, [week])


def restate_weeks(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the original and restated results for member-weeks with late-arriving entries."""
    is_late = datediff("upload_date", "week_start") > 7
    statuses = compute_weekly_status(
        members,
        entries,
        count_if(is_late).alias("late_entries"),
        F.max("upload_date").alias("last_upload_date"),
        round_half_away(exact_sum(when(~is_late, col("calories")))).alias(
            "first_calories"
        ),
    )
    first_status = compliance.goal_status("first_calories", "weekly_calorie_target")
    return statuses.filter(col("late_entries") > 0).select(
        "user_id",
        "week_start",
        "late_entries",
        "last_upload_date",
        "first_calories",
        col("weekly_calories").alias("restated_calories"),
        first_status.alias("first_status"),
        col("goal_status").alias("restated_status"),
        (first_status != col("goal_status")).alias("status_changed"),
    )


def profile_arrival_delays(entries: DataFrame) -> DataFrame:
    """Aggregate entries by event week and arrival delay, with the cumulative percentage received.

    ``weeks_late`` is 0 for uploads on or before the Monday after the event week.
    """
    days_late = datediff("upload_date", "week_start") - 7
    weeks_late = greatest(ceil(days_late / 7), lit(0))
    by_week = Window.partitionBy("week_start")
    cumulative, total = (
        F.sum("entries").over(w) for w in (by_week.orderBy("weeks_late"), by_week)
    )
    return (
        dated_entries(entries)
        .groupBy("week_start", weeks_late.alias("weeks_late"))
        .agg(count("*").alias("entries"), exact_sum("calories").alias("calories"))
        .withColumn("received_pct", percent(cumulative, total))
    )


def compute_compliance_trend(statuses: DataFrame) -> DataFrame:
    """Compute active members' compliance rate and its week-over-week change, per goal and week."""
    by_week = Window.partitionBy("goal").orderBy(unix_date("week_start"))
    previous_rate = F.max("compliance_rate_pct").over(by_week.rangeBetween(-7, -7))
    return (
        statuses.groupBy("goal", "week_start")
        .agg(*compliance.status_counts("goal_status"))
        .drop("users_in_surplus", "users_in_deficit")
        .withColumns(compliance.compliance_rating("users_on_track", "total_users"))
        .withColumn(
            "rate_change", F.round(col("compliance_rate_pct") - previous_rate, 1)
        )
    )


def count_transitions(statuses: DataFrame, latest_upload: Column) -> DataFrame:
    """Count week-to-week status transitions per goal, including transitions to ``not_logged``.

    A week is included only once the upload covering the following week has arrived.
    """
    by_week = Window.partitionBy("user_id").orderBy("week_start")
    is_consecutive = datediff(lead("week_start").over(by_week), "week_start") == 7
    next_status = when(is_consecutive, lead("goal_status").over(by_week)).otherwise(
        "not_logged"
    )
    from_status_total = F.sum("transitions").over(
        Window.partitionBy("goal", "from_status")
    )
    return (
        statuses.withColumn("to_status", next_status)
        .filter(datediff(latest_upload, "week_start") >= 14)
        .groupBy("goal", col("goal_status").alias("from_status"), "to_status")
        .agg(count("*").alias("transitions"), count_distinct("user_id").alias("users"))
        .withColumn("share_pct", percent("transitions", from_status_total))
    )


def weekly_status_backfill(
    spark: SparkSession,
    sf_dir: str,
    store: Store | None = None,
    week: date | None = None,
) -> DataFrame:
    """Backfill each member's intake and status for all calendar weeks or a single week.

    Returns one row per member and week with an entry. Unlike the weekly report, this groups entries
    by event week rather than by upload.
    """
    entries = archived_entries(spark, sf_dir, store)
    store = store or Store.scratch(spark)
    rebuild_weekly_status(store, get_staged_members(spark, sf_dir), entries, week)
    return store.read(WEEKLY_STATUS)


def late_row_restatement(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Restate the weeks that were reported to members before all their entries had arrived.

    Returns one row per member and week with late entries, giving the original and restated total
    and status so that a misreported status can be corrected.
    """
    return restate_weeks(
        get_staged_members(spark, sf_dir), archived_entries(spark, sf_dir, store)
    )


def late_arrival_profile(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Measure how long each week's entries take to arrive.

    Returns one row per event week and delay in weeks, with the cumulative percentage of that week's
    entries received.
    """
    return profile_arrival_delays(archived_entries(spark, sf_dir, store))


def compliance_trend(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Report the compliance trend, with one row per goal and calendar week.

    Only members who logged that week are included. ``rate_change`` is the week-over-week change.
    """
    statuses = compute_weekly_status(
        get_staged_members(spark, sf_dir), archived_entries(spark, sf_dir, store)
    )
    return compute_compliance_trend(statuses)


def status_transitions(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Compute week-to-week transition rates between goal statuses.

    Returns one row per goal and pair of statuses in consecutive weeks, where ``not_logged`` means
    the second week has no entries.
    """
    statuses = compute_weekly_status(
        get_staged_members(spark, sf_dir), archived_entries(spark, sf_dir, store)
    )
    latest_upload = (
        read_table(spark, sf_dir, "foodlog_uploads").agg(F.max("upload_date")).scalar()
    )
    return count_transitions(statuses, latest_upload)
