"""Next-week churn prediction and calorie forecasts for active users.

Both models train on pairs of consecutive uploads and score the users in the latest upload they
receive. The two jobs hold out the most recent upload and compare the predictions against it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    log,
    percentile,
    try_divide,
    when,
    zeroifnull,
)

from intake_analytics.functions.dates import parse_timestamp_date
from intake_analytics.functions.numeric import clamp, exact_sum, finite
from intake_analytics.operators.regression import fit_median, fit_probability
from intake_analytics.plans.history.foodlog import archived_entries, upload_dates
from intake_analytics.sources.scratch import materialize
from intake_analytics.sources.store import Store
from intake_analytics.sources.tables import read_table

_DAYS_PER_UPLOAD = 7


def summarize_uploads(entries: DataFrame) -> DataFrame:
    """Aggregate ``entries``, ``calories`` and trailing ``idle_days`` per user and upload."""
    idle = datediff("upload_date", "date") - 1
    with_user_id = entries.filter(isnotnull("user_id"))
    return with_user_id.groupBy("user_id", "upload_date").agg(
        count("*").alias("entries"),
        zeroifnull(exact_sum(finite("calories"))).alias("calories"),
        least(F.min(when(idle >= 0, idle)), lit(_DAYS_PER_UPLOAD)).alias("idle_days"),
    )


def predict_churn(
    members: DataFrame, activity: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Predict how likely each user in the last upload in ``dates`` is to be absent from the next.

    Uses logistic regression on entry count, activity relative to the user's median week, idle days
    and whether the user appears in ``members``.
    """
    user_weeks = materialize(_with_baseline_and_next_upload(members, activity, dates))
    features = [
        log("entries"),
        log("usual_entries"),
        least(col("entries") / col("usual_entries"), lit(1.0)),
        col("idle_days"),
        isnull("listed"),
        _is_likely_mistyped_id(),
    ]
    train = user_weeks.filter(~col("is_newest"))
    probability = fit_probability(train, features, isnull("next_calories"))
    return user_weeks.filter("is_newest").select(
        "user_id", F.round(probability, 6).alias("lapse_probability")
    )


def forecast_calories(
    members: DataFrame, activity: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Forecast the next upload's calories for each user in the last upload in ``dates``.

    Uses median regression on the ratio to the user's baseline (median weekly calories), which is
    robust to high-volume accounts and churn. Falls back to the baseline without training data.
    """
    user_weeks = materialize(_with_baseline_and_next_upload(members, activity, dates))
    baseline = col("usual_calories")

    def normalize(calories: Column) -> Column:
        return clamp(try_divide(calories, baseline), 0, 3)

    current_ratio = normalize(col("calories"))
    shortfall = greatest(0.8 - current_ratio, lit(0.0))
    features = [
        current_ratio,
        shortfall,
        normalize(col("mean_calories")),
        col("idle_days"),
    ]
    features.append(_is_likely_mistyped_id())
    train = user_weeks.filter(~col("is_newest") & (baseline > 0))
    label = normalize(zeroifnull("next_calories"))
    ratio = lit(1.0) if train.isEmpty() else fit_median(train, features, label, 0.03)
    forecast = when(baseline > 0, greatest(ratio, lit(0.0)) * baseline).otherwise(0.0)
    return user_weeks.filter("is_newest").select(
        "user_id",
        col("calories").alias("previous_calories"),
        F.round(forecast, 1).alias("forecast_calories"),
    )


def lapse_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict which users will stop logging, so that coaches can contact them in time.

    Returns one row per user in the second-to-last upload, with the predicted churn probability and
    the actual outcome from the held-out latest upload.
    """
    uploads = read_table(spark, sf_dir, "foodlog_uploads")
    dates = upload_dates(uploads)
    activity = summarize_uploads(
        uploads.withColumn("date", parse_timestamp_date("timestamp"))
    )
    return (
        predict_churn(read_table(spark, sf_dir, "members"), activity, dates[:-1])
        .join(activity.filter(col("upload_date").isin(dates[-1:])), "user_id", "left")
        .select("user_id", isnull("entries").alias("lapsed"), "lapse_probability")
    )


def next_week_intake_forecast(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Forecast the calories each active user will log in the next upload.

    Returns one row per user in the second-to-last upload, with the forecast and the actual total
    from the held-out latest upload.
    """
    dates = upload_dates(read_table(spark, sf_dir, "foodlog_uploads"))
    activity = materialize(summarize_uploads(archived_entries(spark, sf_dir, store)))
    actual = zeroifnull("calories").alias("actual_calories")
    return (
        forecast_calories(read_table(spark, sf_dir, "members"), activity, dates[:-1])
        .join(activity.filter(col("upload_date").isin(dates[-1:])), "user_id", "left")
        .select("user_id", "previous_calories", actual, "forecast_calories")
    )


def _is_likely_mistyped_id() -> Column:
    """Check whether the user ID matches no member and has few entries, which suggests a typo."""
    return isnull("listed") & (col("usual_entries") <= 2)


def _with_baseline_and_next_upload(
    members: DataFrame, activity: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Filter to ``dates`` and add each user's running baselines and next upload's calories."""
    member_ids = members.select("user_id", lit(True).alias("listed")).distinct()
    by_upload = Window.partitionBy("user_id").orderBy("upload_no")
    upload_no = col("upload_no")
    in_next_upload = lead(upload_no).over(by_upload) == upload_no + 1
    return (
        activity.filter(col("upload_date").isin(list(dates)))
        .join(member_ids, "user_id", "left")
        .withColumn(
            "upload_no",
            array_position(lit(list(dates)).cast("array<date>"), col("upload_date")),
        )
        .withColumns(
            {
                "is_newest": upload_no == len(dates),
                "usual_entries": percentile("entries", 0.5).over(by_upload),
                "usual_calories": percentile("calories", 0.5).over(by_upload),
                "mean_calories": avg("calories").over(by_upload),
                "next_calories": when(in_next_upload, lead("calories").over(by_upload)),
            }
        )
    )
