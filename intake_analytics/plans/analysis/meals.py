"""Meal timing and per-user calorie breakdowns by meal type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lower,
    trim,
    when,
    zeroifnull,
)

from intake_analytics.functions.dates import epoch_seconds
from intake_analytics.functions.numeric import exact_mean, exact_sum, percent
from intake_analytics.plans.weekly.report import get_staged_entries
from intake_analytics.schemas import MEAL_TYPES


def profile_meal_times(entries: DataFrame) -> DataFrame:
    """Aggregate entries, users, mean calories and hourly share by weekday, hour and meal type."""
    weekday_meal_total = F.sum("entries").over(
        Window.partitionBy("weekday", "meal_type")
    )
    return (
        entries.filter(isnotnull("timestamp"))
        .groupBy("weekday", "hour", "meal_type")
        .agg(
            count("*").alias("entries"),
            count_distinct("user_id").alias("users"),
            exact_mean("calories").alias("avg_calories"),
        )
        .withColumn("share_pct", percent("entries", weekday_meal_total))
    )


def describe_meal_patterns(entries: DataFrame) -> DataFrame:
    """Compute each user's calories by meal, days without breakfast and mean daily eating span.

    Meal types are matched ignoring case and surrounding spaces.
    """
    label = lower(trim("meal_type"))
    meal = col("meal")
    meal_types = (*MEAL_TYPES, "other")
    seconds = epoch_seconds("timestamp")
    daily = (
        entries.filter(isnotnull("user_id"))
        .withColumn("meal", when(label.isin(*MEAL_TYPES), label).otherwise("other"))
        .groupBy("user_id", "date")
        .agg(
            *(
                exact_sum(when(meal == name, col("calories"))).alias(name)
                for name in meal_types
            ),
            bool_or(meal == "breakfast").alias("had_breakfast"),
            (F.max(seconds) - F.min(seconds)).alias("span_seconds"),
        )
    )
    return daily.groupBy("user_id").agg(
        *(zeroifnull(exact_sum(name)).alias(f"{name}_calories") for name in meal_types),
        count("date").alias("days_logged"),
        count_if(isnotnull("date") & ~col("had_breakfast")).alias(
            "days_without_breakfast"
        ),
        (avg("span_seconds") / 60).alias("avg_span_minutes"),
    )


def meal_timing_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile this week's meal times, for use in scheduling reminders.

    Returns one row per weekday, hour and meal type, with entry and user counts, mean calories and
    the hour's share of all entries for that weekday and meal type.
    """
    return profile_meal_times(get_staged_entries(spark, sf_dir))


def meal_pattern_by_member(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each user's meal pattern this week for their coach.

    Returns one row per user, with calories per meal type, the number of days without breakfast and
    the mean minutes between a day's first and last entries.
    """
    return describe_meal_patterns(get_staged_entries(spark, sf_dir))
