"""Estimate members' actual energy expenditure from their weight trend and logged intake."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    flatten,
    get,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from intake_analytics.functions.columns import with_pushdown_barrier
from intake_analytics.functions.numeric import exact_mean
from intake_analytics.functions.nutrition import KCAL_PER_KG, goal_adjustment
from intake_analytics.plans.analysis.intake import daily_weigh_ins
from intake_analytics.plans.history.foodlog import archived_daily_totals
from intake_analytics.plans.history.members import (
    is_closure,
    latest_changes,
    mean_heights,
    with_targets,
)
from intake_analytics.sources.scratch import materialize
from intake_analytics.sources.store import Store
from intake_analytics.sources.tables import read_table

MIN_WEIGH_INS = 3
MIN_WEIGHED_DAYS = 14


def weight_trends(weigh_ins_df: DataFrame) -> DataFrame:
    """Compute the Theil-Sen slope ``kg_per_day`` for users with a sufficient weigh-in count and span.

    This is the median of all pairwise slopes, so it is robust to a single data entry error.
    Each user has at most one weigh-in per date; slopes stay in an array and are never exploded.
    """
    slopes = col("slopes")
    lower_median, upper_median = (
        get(slopes, ((size(slopes) - offset) / 2).cast("int")) for offset in (1, 0)
    )
    return (
        weigh_ins_df.groupBy("user_id")
        .agg(
            collect_list(struct("date", "weight_kg")).alias("points"),
            count("*").alias("weigh_ins"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .filter(col("weigh_ins") >= MIN_WEIGH_INS)
        .filter(datediff("last_date", "first_date") >= MIN_WEIGHED_DAYS)
        .withColumn(
            "slopes", with_pushdown_barrier(sort_array(_pairwise_slopes(col("points"))))
        )
        .withColumn("kg_per_day", lower_median / 2 + upper_median / 2 + 0.0)
        .drop("points", "slopes")
    )


def calibrate_targets(
    targets_df: DataFrame, weigh_ins_df: DataFrame, daily_totals_df: DataFrame
) -> DataFrame:
    """Add a calibrated calorie target based on mean intake minus the energy stored as body weight."""
    trends_df = materialize(targets_df.join(weight_trends(weigh_ins_df), "user_id"))
    in_trend_period = (col("first_date") <= col("date")) & (
        col("date") < col("last_date")
    )
    intake_df = (
        daily_totals_df.join(trends_df, "user_id")
        .filter(in_trend_period)
        .groupBy("user_id")
        .agg(
            count("daily_calories").alias("days_logged"),
            exact_mean("daily_calories").alias("avg_daily_calories"),
        )
    )
    expenditure = col("avg_daily_calories") - KCAL_PER_KG * col("kg_per_day")
    return trends_df.join(intake_df, "user_id", "left").select(
        *targets_df.columns,
        "weigh_ins",
        "kg_per_day",
        zeroifnull("days_logged").alias("days_logged"),
        "avg_daily_calories",
        expenditure.alias("observed_expenditure"),
        (expenditure + goal_adjustment("goal")).alias("calibrated_target"),
    )


def calorie_target_calibration(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Compare each member's formula-based calorie target with their observed energy expenditure.

    Returns one row per open account with at least three weigh-ins spanning two weeks or more. Observed
    values are null if no intake was logged in that period, and are neither rounded nor clamped.
    """
    members_df, updates_df = (
        read_table(spark, sf_dir, name) for name in ("members", "member_updates")
    )
    profiles_df = latest_changes(updates_df).filter(~is_closure())
    targets_df = with_targets(profiles_df, mean_heights(members_df))
    return calibrate_targets(
        targets_df.select("user_id", "goal", "daily_calorie_target"),
        daily_weigh_ins(updates_df),
        archived_daily_totals(spark, sf_dir, store),
    )


def _pairwise_slopes(points: Column) -> Column:
    def compute_slope(a: Column, b: Column) -> Column:
        return (a["weight_kg"] - b["weight_kg"]) / datediff(a["date"], b["date"])

    def compute_slopes_to_preceding(point: Column, index: Column) -> Column:
        return transform(
            F.slice(points, 1, index), lambda other: compute_slope(point, other)
        )

    return flatten(transform(points, compute_slopes_to_preceding))
