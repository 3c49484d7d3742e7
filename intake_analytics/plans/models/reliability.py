"""Reliability scoring to flag accounts whose food logs could distort compliance metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    median,
    percentile,
    pmod,
    regr_slope,
    sqrt,
    struct,
    trim,
    try_divide,
    unix_date,
    var_pop,
    when,
    zeroifnull,
)

from intake_analytics.functions.compliance import ON_TRACK
from intake_analytics.functions.dates import epoch_seconds, parse_timestamp
from intake_analytics.functions.numeric import (
    clamp,
    exact_mean,
    exact_sum,
    round_half_away,
    rounded_percent,
)
from intake_analytics.functions.nutrition import KCAL_PER_KG
from intake_analytics.operators.joins import lookup
from intake_analytics.operators.spreading import Spread
from intake_analytics.plans.analysis.intake import daily_weigh_ins
from intake_analytics.plans.history.foodlog import archived_entries, dated_entries
from intake_analytics.plans.weekly.cleaning import profile_tdee
from intake_analytics.plans.weekly.report import (
    get_staged_members,
    build_current_report,
)
from intake_analytics.sources.scratch import materialize
from intake_analytics.sources.store import Store
from intake_analytics.sources.tables import read_table

MIN_DAYS = 7
FLAG_SCORE_THRESHOLD = 0.5

# Each signal's score scales linearly from 0 at the first value to 1 at the second.
_ENTRIES_PER_DAY = (6, 12)
_EXTRA_MEAL_SHARE = (0.04, 0.16)
_REPEATED_TIME_SHARE = (0.12, 0.36)
_UNREPORTED_SHARE = (0.08, 0.26)

_MAIN_MEALS = ("breakfast", "lunch", "dinner")
_REPEATED_TIME_TOLERANCE_SECONDS = 4 * 60
_PLAUSIBLE_EXPENDITURE_KCAL = (1000, 6000)
# Weigh-ins that deviate from the user's median by more than this fraction are treated as
# data entry errors, such as pounds entered as kilograms.
_WEIGHT_OUTLIER_TOLERANCE = 0.2
_MIN_WEIGH_INS, _MIN_WEIGHED_DAYS = 3, 21


def score_logging_anomalies(
    members: DataFrame, weigh_ins: DataFrame, entries: DataFrame
) -> DataFrame:
    """Score each user with dated entries from 0 to 1 on three signals and identify the strongest.

    * ``shared``: too many entries for one person, or fully logged days whose main meals often
      contain multiple foods and more calories than a single meal. A meal split into two servings
      does not count.
    * ``automated``: foods logged within minutes of the same time of day as their last occurrence.
    * ``under_reporting``: median daily calories are below the intake implied by the profile's
      energy expenditure and the weight trend. The trend's standard error is applied in the
      member's favour, so noisy weigh-ins do not cause false positives. Requires a staged profile
      and a few weeks of weigh-ins.

    Users with less than a week of logged days score 0 due to insufficient data.
    """
    servings = materialize(_entry_features(entries))
    spread = Spread.of(servings, ["user_id"]).unbuffered(servings.sparkSession)
    user_features = materialize(spread.reduce(servings, ["user_id"], _user_features))
    expenditure = profile_tdee()
    user_expenditure = (
        members.filter(expenditure.between(*_PLAUSIBLE_EXPENDITURE_KCAL))
        .groupBy("user_id")
        .agg(F.min(expenditure).alias("expenditure"))
    )
    trend = col("weight_trend_kg_per_week")
    reported_share_upper_bound = _reported_share(trend - col("trend_error"))
    has_extra_entries = col("entries_per_day") > len(_MAIN_MEALS)
    signals = {
        "shared": greatest(
            _linear_score(col("entries_per_day"), *_ENTRIES_PER_DAY),
            _linear_score(
                when(has_extra_entries, col("extra_meal_share")), *_EXTRA_MEAL_SHARE
            ),
        ),
        "automated": _linear_score(col("clockwork_share"), *_REPEATED_TIME_SHARE),
        "under_reporting": _linear_score(
            1 - reported_share_upper_bound, *_UNREPORTED_SHARE
        ),
    }
    score = col("unreliability_score")
    top_signal = coalesce(
        *(when(col(f"{name}_score") == score, name) for name in signals)
    )
    return (
        user_features.join(_weight_trends(weigh_ins, user_features), "user_id", "left")
        .join(user_expenditure, "user_id", "left")
        .withColumn("reported_share", _reported_share(trend))
        .withColumns({f"{name}_score": value for name, value in signals.items()})
        .withColumn(
            "unreliability_score", greatest(*(f"{name}_score" for name in signals))
        )
        .withColumn("suspected", when(score >= FLAG_SCORE_THRESHOLD, top_signal))
        .drop("expenditure", "trend_error", "period")
    )


def compare_trusted_compliance(report: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute compliance and mean intake per goal, for all report rows and for trusted rows."""
    flagged_users = lookup(scores.select("user_id", "suspected").dropna())
    is_trusted = isnull("suspected")
    is_on_track = col("goal_status") == ON_TRACK

    def build_metrics(mask: Column, prefix: str) -> list[Column]:
        rate = rounded_percent(count_if(mask & is_on_track), count_if(mask))
        kcal = round_half_away(exact_mean(when(mask, col("avg_daily_calories"))), 0)
        return [
            rate.alias(f"{prefix}compliance_rate_pct"),
            kcal.alias(f"{prefix}avg_daily_kcal"),
        ]

    return (
        report.join(flagged_users, "user_id", "left")
        .groupBy("goal")
        .agg(
            count("*").alias("total_users"),
            count("suspected").alias("users_suspected"),
            *build_metrics(lit(True), ""),
            *build_metrics(is_trusted, "trusted_"),
        )
    )


def unreliable_logger_detection(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Identify accounts to exclude from compliance metrics, with supporting evidence.

    Returns one row per user with a dated entry, containing their logging features, a score per
    signal, and the ``suspected`` anomaly type, if any.
    """
    weigh_ins = daily_weigh_ins(read_table(spark, sf_dir, "member_updates"))
    entries = archived_entries(spark, sf_dir, store)
    return score_logging_anomalies(
        get_staged_members(spark, sf_dir), weigh_ins, entries
    )


def trusted_compliance(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Measure how much flagged accounts distort this week's insights.

    Returns one row per goal, with its compliance rate and mean daily calories including and
    excluding those accounts. One shared account can affect the mean as much as hundreds of members.
    """
    scores = unreliable_logger_detection(spark, sf_dir, store)
    return compare_trusted_compliance(build_current_report(spark, sf_dir), scores)


def _entry_features(entries: DataFrame) -> DataFrame:
    """Select the features of each dated entry, with seconds since midnight as ``clock``."""
    time_of_day = pmod(
        epoch_seconds(parse_timestamp("timestamp_text")), lit(24 * 60 * 60)
    )
    meal = F.lower(trim("meal_type"))
    return dated_entries(entries).select(
        "user_id",
        "date",
        meal.alias("meal"),
        "food_item",
        "calories",
        time_of_day.alias("clock"),
    )


def _user_features(servings: DataFrame) -> DataFrame:
    """Aggregate the food log features used for scoring into one row per user."""
    # The generator blocks column pruning, so the three aggregations can reuse one shuffle by user.
    inlined_columns = inline(array(struct(*servings.drop("user_id").columns)))
    servings = servings.filter(isnotnull("user_id")).select("user_id", inlined_columns)
    return (
        _daily_logging_stats(servings)
        .join(_extra_meal_share(servings), "user_id", "left")
        .join(_repeated_time_share(servings), "user_id")
    )


def _daily_logging_stats(servings: DataFrame) -> DataFrame:
    """Compute each user's daily medians and a logging ``period`` that excludes outlier dates."""
    return (
        servings.groupBy("user_id", "date")
        .agg(count("*").alias("entries"), exact_sum("calories").alias("calories"))
        .groupBy("user_id")
        .agg(
            count("*").alias("days_logged"),
            median("entries").alias("entries_per_day"),
            median("calories").alias("calories_per_day"),
            percentile(unix_date("date"), [0.1, 0.9]).alias("period"),
        )
    )


def _extra_meal_share(servings: DataFrame) -> DataFrame:
    """Estimate the extra calories from multi-food main meals relative to a single-food baseline."""
    is_multi_food = col("foods") > 1
    medians = (
        median(when(mask, col("calories"))) for mask in (is_multi_food, ~is_multi_food)
    )
    share = count_if(is_multi_food) / count("*") * (try_divide(*medians) - 1)
    return (
        servings.filter(col("meal").isin(*_MAIN_MEALS))
        .groupBy("user_id", "date", "meal")
        .agg(
            count_distinct("food_item").alias("foods"),
            exact_sum("calories").alias("calories"),
        )
        .groupBy("user_id")
        .agg(when(count_if(is_multi_food) >= MIN_DAYS, share).alias("extra_meal_share"))
    )


def _repeated_time_share(servings: DataFrame) -> DataFrame:
    previous_time = lag("clock").over(
        Window.partitionBy("user_id", "food_item").orderBy("date")
    )
    is_repeated_time = (
        F.abs(col("clock") - previous_time) <= _REPEATED_TIME_TOLERANCE_SECONDS
    )
    return (
        servings.groupBy("user_id", "food_item", "date")
        .agg(F.min("clock").alias("clock"))
        .withColumn("punctual", is_repeated_time.cast("int"))
        .groupBy("user_id")
        .agg(
            when(count("punctual") >= MIN_DAYS, avg("punctual")).alias(
                "clockwork_share"
            )
        )
    )


def _weight_trends(weigh_ins: DataFrame, user_features: DataFrame) -> DataFrame:
    """Fit each user's least-squares weight change per week of logging, with its standard error."""
    weight = col("weight_kg")
    median_weight = col("usual")
    day = unix_date("date")
    has_enough_data = (count("*") >= _MIN_WEIGH_INS) & (
        F.max(day) - F.min(day) >= _MIN_WEIGHED_DAYS
    )
    slope = regr_slope(weight, day)
    scaled_residual_var = greatest(
        try_divide(var_pop(weight), var_pop(day)) - slope**2, lit(0.0)
    )
    std_error = sqrt(try_divide(scaled_residual_var, count("*") - 2))
    return (
        weigh_ins.join(user_features.select("user_id", "period"), "user_id")
        .filter(day.between(col("period")[0] - 7, col("period")[1] + 7))
        .withColumn("usual", median(weight).over(Window.partitionBy("user_id")))
        .filter(
            F.abs(weight - median_weight) <= median_weight * _WEIGHT_OUTLIER_TOLERANCE
        )
        .groupBy("user_id")
        .agg(
            when(has_enough_data, slope * 7).alias("weight_trend_kg_per_week"),
            (std_error * 7).alias("trend_error"),
        )
    )


def _reported_share(kg_per_week: Column) -> Column:
    estimated_intake = col("expenditure") + kg_per_week * KCAL_PER_KG / 7
    return when(estimated_intake > 0, col("calories_per_day") / estimated_intake)


def _linear_score(value: Column, lower: float, upper: float) -> Column:
    score = when(
        col("days_logged") >= MIN_DAYS, clamp((value - lower) / (upper - lower), 0, 1)
    )
    return F.round(zeroifnull(score), 4)
