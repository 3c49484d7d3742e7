"""Daily intake trends. Inputs have one row per user and date, bounding window partition sizes."""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnotnull,
    lead,
    lit,
    map_from_arrays,
    percentile_approx,
    rint,
    unix_date,
    when,
)

from intake_analytics.functions.numeric import (
    exact_mean,
    finite,
    apply_as_decimal,
    round_half_away,
)
from intake_analytics.operators.dedup import keep_latest
from intake_analytics.operators.joins import join_as_of
from intake_analytics.plans.history.foodlog import archived_daily_totals
from intake_analytics.plans.history.members import CHANGE_ORDER, is_closure
from intake_analytics.sources.store import Store
from intake_analytics.sources.tables import read_table

TRAILING_PERIODS_DAYS = (7, 28)
PERCENTILES = (5, 25, 50, 75, 95, 99)


def trailing_averages(
    daily: DataFrame, periods: Sequence[int] = TRAILING_PERIODS_DAYS
) -> DataFrame:
    """Compute rolling mean calories over the logged days in each trailing calendar period."""
    user_window = Window.partitionBy("user_id").orderBy("day_no")
    rolling_cols = {}
    for period in periods:
        trailing_window = user_window.rangeBetween(1 - period, 0)
        rolling_cols[f"days_{period}"] = count("daily_calories").over(trailing_window)
        rolling_cols[f"avg_calories_{period}"] = avg("daily_calories").over(
            trailing_window
        )
    indexed = daily.select(
        "user_id", "date", "daily_calories", unix_date("date").alias("day_no")
    )
    return indexed.withColumns(rolling_cols).drop("day_no")


def find_outlier_days(
    daily: DataFrame, mad_threshold: int = 5, min_days: int = 7
) -> DataFrame:
    """Find days more than ``mad_threshold`` median absolute deviations from the user's median.

    Medians are used because a single mistyped portion would skew a mean.
    """
    # Integer millionths and their halves are exact in doubles, so floating-point error cannot flag
    # a day that is exactly at the threshold.
    total = col("millionths")
    median = col("median")
    mad = col("usual_deviation")
    window = Window.partitionBy("user_id")
    deviation = F.abs(total - median)
    return (
        daily.withColumn("millionths", rint(col("daily_calories") * 1e6))
        .withColumns(
            {"days": count(total).over(window), "median": F.median(total).over(window)}
        )
        .withColumn("usual_deviation", F.median(deviation).over(window))
        .filter(
            (col("days") >= min_days) & (mad > 0) & (deviation > mad * mad_threshold)
        )
        .select(
            "user_id",
            "date",
            "daily_calories",
            (median / 1e6).alias("median_calories"),
            (mad / 1e6).alias("median_deviation"),
            when(total > median, "high").otherwise("low").alias("direction"),
        )
    )


def daily_weigh_ins(updates: DataFrame) -> DataFrame:
    """Return the latest reported weight per user and date."""
    weigh_ins = updates.filter(finite("weight_kg").isNotNull() & ~is_closure()).select(
        "user_id",
        col("changed_at").cast("date").alias("date"),
        *CHANGE_ORDER,
        "weight_kg",
    )
    return keep_latest(weigh_ins, ["user_id", "date"], CHANGE_ORDER).drop(*CHANGE_ORDER)


def intake_between_weigh_ins(weigh_ins: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute the weight change and mean daily calories between consecutive weigh-ins."""
    user_window = Window.partitionBy("user_id").orderBy("date")
    change_kg = apply_as_decimal(
        operator.sub, lead("weight_kg").over(user_window), "weight_kg"
    )
    periods = weigh_ins.select(
        "user_id",
        col("date").alias("from_date"),
        lead("date").over(user_window).alias("to_date"),
        round_half_away(change_kg).alias("weight_change_kg"),
    )
    period_starts = periods.select("user_id", "from_date")
    intake = (
        join_as_of(daily, period_starts, "user_id", day="date", since="from_date")
        .groupBy("user_id", "from_date")
        .agg(
            count("daily_calories").alias("days_logged"),
            exact_mean("daily_calories").alias("avg_daily_calories"),
        )
    )
    closed_periods = periods.filter(isnotnull("to_date"))
    return closed_periods.join(intake, ["user_id", "from_date"], "left").fillna(
        {"days_logged": 0}
    )


def estimate_quantiles(
    members: DataFrame, daily: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate daily calorie percentiles per goal using mergeable sketches (0.01% rank error)."""
    probabilities = [percentile / 100 for percentile in percentiles]
    per_goal = (
        daily.join(members.select("user_id", "goal").distinct(), "user_id")
        .groupBy("goal")
        .agg(
            count("daily_calories").alias("user_days"),
            percentile_approx("daily_calories", probabilities, 10_000).alias(
                "estimates"
            ),
        )
    )
    estimates = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    return per_goal.select("*", estimates.alias("percentile", "daily_calories")).select(
        "goal", "percentile", "user_days", "daily_calories"
    )


def rolling_intake(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Compute 7-day and 28-day rolling averages of each user's daily calories.

    Returns one row per user and logged date. Days without calorie data are excluded, so a logging
    gap is not mistaken for fasting.
    """
    return trailing_averages(archived_daily_totals(spark, sf_dir, store))


def unusual_intake_days(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Detect outliers in each user's daily intake, which are likely logging errors.

    Returns one row per day more than five median absolute deviations from the user's median.
    Requires at least seven logged days per user.
    """
    return find_outlier_days(archived_daily_totals(spark, sf_dir, store))


def weight_change_vs_intake(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Compare members' calorie intake with their subsequent weight change.

    Returns one row per user and pair of consecutive weigh-ins, with the weight change and the mean
    calories of the logged days from the first (inclusive) to the second (exclusive).
    """
    weigh_ins = daily_weigh_ins(read_table(spark, sf_dir, "member_updates"))
    return intake_between_weigh_ins(
        weigh_ins, archived_daily_totals(spark, sf_dir, store)
    )


def approx_intake_quantiles(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Estimate the distribution of daily calories for each goal.

    Returns one row per goal and percentile. Unlike a mean, percentiles are robust to outliers such
    as shared accounts.
    """
    members = read_table(spark, sf_dir, "members")
    return estimate_quantiles(members, archived_daily_totals(spark, sf_dir, store))
