"""Calorie repair analysis: tolerance sensitivity and the impact of missing calories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    when,
)

from intake_analytics.functions import compliance
from intake_analytics.functions.numeric import (
    exact_sum,
    finite,
    percent,
    round_half_away,
)
from intake_analytics.functions.nutrition import is_mismatch
from intake_analytics.operators.joins import lookup, splittable
from intake_analytics.plans.weekly.cleaning import (
    deduplicate_submissions,
    flag_mismatches,
)
from intake_analytics.plans.weekly.report import get_staged_entries, get_staged_members
from intake_analytics.sources.tables import read_table

SENSITIVITY_TOLERANCES_KCAL = (5, 10, 20, 50, 100)


def compute_tolerance_sensitivity(
    submissions: DataFrame, tolerances: Sequence[int] = SENSITIVITY_TOLERANCES_KCAL
) -> DataFrame:
    """Compute the number of entries repaired and the calories added and removed per tolerance."""
    tolerance = col("tolerance_kcal")
    needs_repair = is_mismatch("calories", "calories_from_macros", tolerance)
    calorie_delta = when(needs_repair, col("calories_from_macros") - col("calories"))
    return (
        flag_mismatches(deduplicate_submissions(submissions))
        .withColumn("tolerance_kcal", explode(lit(list(tolerances))))
        .groupBy(tolerance)
        .agg(
            count("*").alias("entries"),
            count_if(needs_repair).alias("repaired"),
            exact_sum(greatest(calorie_delta, lit(0.0))).alias("calories_added"),
            exact_sum(greatest(-calorie_delta, lit(0.0))).alias("calories_removed"),
        )
        .withColumn("repaired_pct", percent("repaired", "entries"))
    )


def estimate_missing_calories(
    members: DataFrame, entries: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compare reported and imputed weekly totals for each staged member with missing calories.

    The repair skips entries with null calories, so the report counts them as zero. Here they are
    imputed from the entry's macros, falling back to a standard portion from the food catalog.
    """
    portions = lookup(
        catalog.select("food_item", finite("calories").alias("portion_calories"))
    )
    imputed_calories = coalesce("calories", "calories_from_macros", "portion_calories")
    is_missing = isnull("calories")
    weekly_totals = (
        entries.join(portions, "food_item", "left")
        .groupBy("user_id")
        .agg(
            count_if(is_missing).alias("entries_without_calories"),
            count_if(is_missing & imputed_calories.isNotNull()).alias(
                "entries_estimated"
            ),
            round_half_away(exact_sum("calories")).alias("reported_calories"),
            round_half_away(exact_sum(imputed_calories)).alias("completed_calories"),
        )
        .filter(col("entries_without_calories") > 0)
    )
    target = compliance.weekly_target("daily_calorie_target")
    return (
        members.join(splittable(weekly_totals), "user_id")
        .select(
            *weekly_totals.columns,
            compliance.goal_status("reported_calories", target).alias(
                "reported_status"
            ),
            compliance.goal_status("completed_calories", target).alias(
                "completed_status"
            ),
        )
        .withColumn("status_changed", col("reported_status") != col("completed_status"))
    )


def repair_tolerance_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the calorie repair with alternatives to the default 20 kcal tolerance.

    Returns one row per tolerance, with the repaired entry count and the calories added and removed.
    """
    return compute_tolerance_sensitivity(read_table(spark, sf_dir, "foodlog_week"))


def missing_calorie_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find members whose weekly total is understated because some entries have no calories.

    Returns one row per affected member row, with the total and status before and after imputation.
    """
    members = get_staged_members(spark, sf_dir)
    entries = get_staged_entries(spark, sf_dir)
    return estimate_missing_calories(
        members, entries, read_table(spark, sf_dir, "food_catalog")
    )
