"""Engagement metrics: logging streaks, cohort retention and active users."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from intake_analytics.functions.dates import parse_date
from intake_analytics.functions.numeric import percent
from intake_analytics.operators.joins import join_null_safe
from intake_analytics.plans.weekly.cleaning import dated_submissions
from intake_analytics.sources.tables import read_table

ACTIVE_PERIODS_DAYS = (1, 7, 28)
# 2**15 registers give a standard error of 0.6% with a 32 KiB sketch.
_HLL_LG_CONFIG_K = 15


def find_streaks(submissions: DataFrame) -> DataFrame:
    """Find each user's longest and latest streak of consecutive logged days, and longest gap.

    Submissions are first deduplicated by user and date, so each window partition holds at most one
    row per calendar day.
    """
    user_window = Window.partitionBy("user_id").orderBy("date")
    streaks = (
        dated_submissions(submissions)
        .select("user_id", "date")
        .distinct()
        .select(
            "*",
            (unix_date("date") - row_number().over(user_window)).alias("streak"),
            (datediff("date", lag("date").over(user_window)) - 1).alias("break"),
        )
        .groupBy("user_id", "streak")
        .agg(
            count("*").alias("days"),
            F.min("date").alias("start"),
            F.max("date").alias("end"),
            F.max("break").alias("break"),
        )
    )
    return streaks.groupBy("user_id").agg(
        F.sum("days").alias("days_logged"),
        F.max("days").alias("longest_streak"),
        min_by("start", struct(-col("days"), "start")).alias("longest_streak_start"),
        F.max("end").alias("last_logged"),
        max_by("days", "end").alias("last_streak"),
        zeroifnull(F.max("break")).cast("long").alias("longest_break"),
    )


def compute_cohort_retention(members: DataFrame, uploads: DataFrame) -> DataFrame:
    """Count active and churned members per join-month cohort and upload."""
    cohorts = (
        members.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(trunc(F.min(parse_date("join_date")), "month").alias("cohort_month"))
    )
    user_uploads = uploads.select("user_id", "upload_date").distinct()
    activity = user_uploads.groupBy("user_id").agg(
        collect_set("upload_date").alias("seen")
    )
    # There is only one upload per week, so the collected list stays small.
    upload_dates = (
        uploads.select("upload_date").distinct().agg(collect_list("upload_date"))
    )
    users = cohorts.join(activity, "user_id", "left").withColumn(
        "last_seen", array_max("seen")
    )
    # Also count every member once under a null upload date to get the cohort size.
    counts = (
        users.withColumn("seen", array_append("seen", lit(None)))
        .withColumn("upload_date", explode_outer("seen"))
        .groupBy("cohort_month", "upload_date")
        .agg(
            count("*").alias("users"),
            count_if(col("upload_date") == col("last_seen")).alias("leaving"),
        )
    )
    cohort_spine = (
        counts.filter(isnull("upload_date"))
        .select("cohort_month", col("users").alias("cohort_users"))
        .withColumn("upload_date", upload_dates.scalar())
        .withColumn("upload_date", explode("upload_date"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("upload_date")
    churned_users = F.sum("leaving").over(
        cohort_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        join_null_safe(cohort_spine, counts, ["cohort_month", "upload_date"], "left")
        .select(
            "cohort_month",
            "upload_date",
            "cohort_users",
            zeroifnull("users").alias("active_users"),
            zeroifnull(churned_users).alias("gone_users"),
        )
        .withColumn("retention_pct", percent("active_users", "cohort_users"))
    )


def estimate_active_users(submissions: DataFrame) -> DataFrame:
    """Count submissions per date and estimate distinct users over the trailing 1, 7 and 28 days.

    Builds one HyperLogLog sketch per date and unions the sketches for the longer periods.
    """
    # Hash the user ID because the sketch would otherwise ignore empty strings.
    daily = (
        dated_submissions(submissions)
        .groupBy("date")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("user_id"), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    age_days = col("age")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(age_days < period, col("sketch")))
        ).alias(f"users_{period}d")
        for period in ACTIVE_PERIODS_DAYS
    ]
    return (
        daily.withColumn(
            "age", explode(sequence(lit(0), lit(max(ACTIVE_PERIODS_DAYS) - 1)))
        )
        .groupBy(date_add("date", "age").alias("date"))
        .agg(F.sum(when(age_days == 0, col("rows"))).alias("submissions"), *estimates)
        .filter(isnotnull("submissions"))
    )


def logging_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how consistently each user logs, for use in badges and reminders.

    Returns one row per user, with their longest streak, latest streak and longest gap.
    """
    return find_streaks(read_table(spark, sf_dir, "foodlog_uploads"))


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute member retention by join month.

    Returns one row per cohort and upload, counting active members (present in the upload) and
    churned members (last seen in an earlier upload).
    """
    members = read_table(spark, sf_dir, "members")
    return compute_cohort_retention(
        members, read_table(spark, sf_dir, "foodlog_uploads")
    )


def approx_active_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 1-day, 7-day and 28-day active users for each date.

    Submission counts are exact. User counts are approximate, with a standard error of about 0.6%.
    """
    return estimate_active_users(read_table(spark, sf_dir, "foodlog_uploads"))
