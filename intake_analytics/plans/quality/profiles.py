"""Data profiling for a weekly run: missing values, ranges, plausibility and cleaning metrics."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, zeroifnull

from intake_analytics.functions.columns import move_to_front
from intake_analytics.functions.dates import parse_timestamp_date
from intake_analytics.functions.numeric import (
    exact_mean,
    exact_sum,
    finite,
    percent,
    rounded_percent,
)
from intake_analytics.operators.profiling import missing_values, value_ranges
from intake_analytics.plans.weekly import tables
from intake_analytics.plans.weekly.cleaning import (
    clean_foodlog,
    clean_members,
    dated_submissions,
    find_unparseable_dates,
    is_raw_mismatch,
)
from intake_analytics.plans.weekly.report import (
    build_insights,
    build_report,
    get_staged_members,
    get_run_timestamp,
)
from intake_analytics.plans.weekly.staging import require_readable_dates
from intake_analytics.schemas import ENTRY_KEY
from intake_analytics.sources.store import Table
from intake_analytics.sources.tables import read_table


def audit_layers(layers: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row of audit metrics for the six tables of a weekly run, persisted or not."""
    counts = _combine_summaries(
        layers[tables.RAW_MEMBERS].agg(
            count("*").alias("raw_member_rows"),
            count_if(finite("height_cm").isNull()).alias("heights_missing"),
            count_if(isnull("activity_level")).alias("activity_filled"),
        ),
        layers[tables.RAW_FOODLOG].agg(count("*").alias("raw_log_rows")),
        layers[tables.STAGED_MEMBERS].agg(
            count("*").alias("staged_member_rows"),
            count_if(isnull("height_cm")).alias("heights_left"),
        ),
        layers[tables.STAGED_FOODLOG].agg(
            count("*").alias("staged_log_rows"),
            count_if("macro_mismatch").alias("mismatches_repaired"),
        ),
        layers[tables.REPORT].agg(count("*").alias("report_rows")),
        layers[tables.INSIGHTS].agg(count("*").alias("insight_rows")),
    )
    duplicate_count = col("raw_log_rows") - col("staged_log_rows")
    to_percent = partial(rounded_percent, half_even=True)
    return counts.select(
        "raw_member_rows",
        "raw_log_rows",
        "staged_member_rows",
        "staged_log_rows",
        "report_rows",
        "insight_rows",
        "heights_missing",
        (col("heights_missing") - col("heights_left")).alias("heights_filled"),
        "activity_filled",
        duplicate_count.alias("duplicates_removed"),
        to_percent(duplicate_count, "raw_log_rows").alias("duplicates_pct"),
        "mismatches_repaired",
        to_percent("mismatches_repaired", "staged_log_rows").alias("mismatches_pct"),
    )


def audit_run(members: DataFrame, submissions: DataFrame) -> DataFrame:
    """Build all layers from the raw tables and run ``audit_layers`` without persisting them."""
    staged_members = clean_members(members)
    entries = clean_foodlog(submissions)
    run_timestamp = get_run_timestamp()
    report = build_report(staged_members, entries, run_timestamp)
    return audit_layers(
        {
            tables.RAW_MEMBERS: members,
            tables.RAW_FOODLOG: submissions,
            tables.STAGED_MEMBERS: staged_members,
            tables.STAGED_FOODLOG: entries,
            tables.REPORT: report,
            tables.INSIGHTS: build_insights(report, run_timestamp),
        }
    )


def profile_daily_totals(submissions: DataFrame) -> DataFrame:
    """Summarize raw calorie totals per user and day, and their date range, in one row."""
    daily_totals = (
        dated_submissions(submissions)
        .groupBy("user_id", "date")
        .agg(zeroifnull(exact_sum(finite("calories"))).alias("calories"))
    )
    return daily_totals.agg(
        count("*").alias("user_days"),
        exact_mean("calories").alias("mean_daily_calories"),
        F.min("calories").alias("min_daily_calories"),
        F.max("calories").alias("max_daily_calories"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def profile_mismatches(submissions: DataFrame) -> DataFrame:
    """Summarize submissions whose logged calories do not match their macros, in one row."""
    return submissions.agg(
        count("*").alias("raw_rows"),
        count_if(is_raw_mismatch()).alias("mismatched_rows"),
    ).withColumn("mismatch_pct", percent("mismatched_rows", "raw_rows"))


def describe_raw_layer(members: DataFrame, submissions: DataFrame) -> DataFrame:
    """Summarize the two raw tables' row counts, quality issues and daily calories in one row."""
    key_counts = submissions.groupBy(*ENTRY_KEY).count()
    metrics = _combine_summaries(
        members.agg(
            count("*").alias("member_rows"),
            count_if(finite("height_cm").isNull()).alias("heights_missing"),
            count_if(isnull("activity_level")).alias("activity_missing"),
        ),
        key_counts.agg(
            zeroifnull(F.sum("count")).alias("log_rows"),
            zeroifnull(F.sum(col("count") - 1)).alias("duplicate_rows"),
        ),
        profile_mismatches(submissions).select("mismatch_pct"),
        profile_daily_totals(submissions),
    )
    return metrics.select(move_to_front(["member_rows", "log_rows"], metrics.columns))


def run_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row counts of all layers and the cleaning metrics in one row.

    Use this to reconcile the delivered data with the report.
    """
    members = read_table(spark, sf_dir, "members")
    return audit_run(members, read_table(spark, sf_dir, "foodlog_week"))


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile missing values in the raw members and submissions.

    Returns one row per column containing nulls or NaNs, with their count and percentage.
    """
    members, foodlog = (
        missing_values(read_table(spark, sf_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("members", "foodlog_week")
    )
    return members.union(foodlog)


def range_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum and maximum target, join date and log date in one row.

    Implausible values are deliberately kept, to expose problems such as a negative target or a
    date that is off by years.
    """
    members = get_staged_members(spark, sf_dir).select(
        col("daily_calorie_target").alias("target"), col("join_date").cast("date")
    )
    # Duplicate entries share the same date, so the range needs no deduplication.
    foodlog = read_table(spark, sf_dir, "foodlog_week").select(
        parse_timestamp_date("timestamp").alias("log_date")
    )
    return _combine_summaries(value_ranges(members), value_ranges(foodlog))


def raw_daily_total_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile raw calories per user and day to check that an upload is plausible.

    Returns one row with the number of user-days and their mean, minimum and maximum total. No
    deduplication or calorie repair is applied.
    """
    profile = profile_daily_totals(read_table(spark, sf_dir, "foodlog_week"))
    return profile.drop("first_date", "last_date")


def raw_mismatch_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how often logged and macro-derived calories differ by more than 20 kcal.

    Returns one row covering all raw submissions, so it measures the app rather than the cleaning.
    """
    return profile_mismatches(read_table(spark, sf_dir, "foodlog_week"))


def unreadable_dates(
    spark: SparkSession, sf_dir: str, strict: bool = False
) -> DataFrame:
    """Find unparseable join dates and timestamps that staging would convert to null.

    Returns one row per distinct value, with its count and an example user for follow-up. With
    ``strict``, any such value fails the job, as in a strict weekly run.
    """
    members, foodlog = (
        read_table(spark, sf_dir, name) for name in ("members", "foodlog_week")
    )
    if strict:
        require_readable_dates(members, foodlog)
    return find_unparseable_dates(members, foodlog)


def _combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
