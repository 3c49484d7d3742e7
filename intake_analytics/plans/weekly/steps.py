"""Intermediate steps of the weekly pipeline, each exposed as a table of inputs and outputs.

The stored tables contain only final results. These tables help support explain how a target was
calculated, which entries were modified and how a rating was derived.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from intake_analytics.functions.dates import calendar_parts, parse_timestamp
from intake_analytics.functions.numeric import finite
from intake_analytics.plans.history.foodlog import aggregate_daily_totals
from intake_analytics.plans.weekly import cleaning
from intake_analytics.plans.weekly.report import (
    get_staged_entries,
    get_staged_members,
    build_current_report,
    macro_shares,
    aggregate_weekly_totals,
)
from intake_analytics.schemas import MACRO_COLUMNS
from intake_analytics.sources.tables import read_table


def filled_heights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each member's height before and after mean imputation by gender."""
    members = read_table(spark, sf_dir, "members").select(
        "user_id", "gender", finite("height_cm").alias("entered_height_cm"), "height_cm"
    )
    return cleaning.fill_heights(members)


def filled_activity_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each member's activity level before and after filling nulls with the default."""
    members = read_table(spark, sf_dir, "members").select(
        "user_id",
        col("activity_level").alias("entered_activity_level"),
        "activity_level",
    )
    return cleaning.fill_activity_levels(members)


def target_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each member's basal metabolic rate, daily energy expenditure and calorie target."""
    return get_staged_members(spark, sf_dir).select(
        "user_id",
        cleaning.profile_bmr().alias("basal_rate"),
        "activity_level",
        cleaning.profile_tdee().alias("energy_expenditure"),
        "goal",
        "daily_calorie_target",
    )


def kept_submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the week's deduplicated submissions, before any further cleaning."""
    return cleaning.deduplicate_submissions(read_table(spark, sf_dir, "foodlog_week"))


def calorie_repairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each entry's logged, derived and final calories. Staging drops the logged value."""
    entries = kept_submissions(spark, sf_dir).select(
        "log_id",
        "user_id",
        *MACRO_COLUMNS,
        col("calories").alias("logged_calories"),
        "calories"
    )
    return cleaning.repair_calories(entries)


def parsed_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each submission's raw and parsed timestamp, with its date, hour and weekday."""
    return (
        read_table(spark, sf_dir, "foodlog_week")
        .select("log_id", col("timestamp").alias("timestamp_text"))
        .withColumn("timestamp", parse_timestamp("timestamp_text"))
        .withColumns(calendar_parts("timestamp"))
    )


def days_of_the_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-user daily totals underlying the current weekly report."""
    return aggregate_daily_totals(get_staged_entries(spark, sf_dir))


def weekly_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return totals, days logged, mismatch rate and macro split per user, including non-members."""
    return aggregate_weekly_totals(get_staged_entries(spark, sf_dir)).withColumns(
        macro_shares()
    )


def weekly_standings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each member's weekly calorie intake, target, delta and goal status."""
    return build_current_report(spark, sf_dir).select(
        "user_id",
        "weekly_calories",
        "weekly_calorie_target",
        "weekly_calorie_delta",
        "goal_status",
    )
