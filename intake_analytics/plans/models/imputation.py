"""Model-based imputation of missing heights and meal labels.

One fifth of users are held out of training, so each model can be evaluated from its output.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    floor,
    get,
    hour,
    lit,
    lower,
    minute,
    right,
    trim,
    when,
)

from intake_analytics.functions.numeric import clamp, finite
from intake_analytics.operators.regression import fit_least_squares
from intake_analytics.plans.weekly.report import get_staged_entries
from intake_analytics.schemas import MEAL_TYPES
from intake_analytics.sources.scratch import materialize
from intake_analytics.sources.tables import read_table

PLAUSIBLE_HEIGHT_CM = (120, 230)
_FALLBACK_HEIGHT_CM = 170.0
# Values outside these ranges are likely data entry errors, such as a weight in pounds.
_USABLE_WEIGHT_KG = (35, 140)
_USABLE_AGE_YEARS = (14, 100)


def is_held_out() -> Column:
    """Check whether the row is in the holdout set: users whose ID ends in 0 or 5."""
    return coalesce(right("user_id", lit(1)).isin("0", "5"), lit(False))


def predict_heights(members: DataFrame) -> DataFrame:
    """Predict each member's height by linear regression on gender, weight and age."""
    df = members.select(
        "user_id",
        "gender",
        "age",
        finite("weight_kg").alias("weight_kg"),
        finite("height_cm").alias("height_cm"),
        is_held_out().alias("held_out"),
    )
    gender = lower(trim(coalesce("gender", lit(""))))
    features = [
        gender.isin("male", "m"),
        gender.isin("female", "f"),
        *_value_with_missing_flag("weight_kg", *_USABLE_WEIGHT_KG),
        *_value_with_missing_flag("age", *_USABLE_AGE_YEARS),
    ]
    height = col("height_cm")
    train = df.filter(~col("held_out") & height.between(*PLAUSIBLE_HEIGHT_CM))
    if train.isEmpty():
        prediction = lit(_FALLBACK_HEIGHT_CM)
    else:
        prediction = clamp(
            fit_least_squares(train, features, height), *PLAUSIBLE_HEIGHT_CM
        )
    return df.withColumn("predicted_height_cm", F.round(prediction, 1)).withColumn(
        "filled_height_cm", coalesce(height, "predicted_height_cm")
    )


def predict_meal_types(entries: DataFrame) -> DataFrame:
    """Predict each cleaned entry's meal type with naive Bayes on time of day, food and calories.

    Feature hashing keeps the model size fixed regardless of the number of distinct food names.
    """
    output_cols = [
        "log_id",
        "user_id",
        "timestamp",
        "food_item",
        "meal_type",
        "held_out",
    ]
    features = {
        "half_hour": hour("timestamp") * 2 + floor(minute("timestamp") / 30),
        "food": lower(trim("food_item")),
        "size": floor(clamp("calories", 0, 1500) / 100),
    }
    df = materialize(
        entries.withColumn("held_out", is_held_out())
        .withColumns(features)
        .select(*output_cols, *features)
    )
    has_valid_label = col("meal_type").isin(*MEAL_TYPES)
    train = df.filter(has_valid_label & ~col("held_out"))
    classes = sorted(meal for (meal,) in train.select("meal_type").distinct().collect())
    if len(classes) < 2:
        predictions = df.withColumn(
            "predicted_meal_type", lit([*classes, MEAL_TYPES[0]][0])
        )
    else:
        hasher = FeatureHasher(
            inputCols=[*features], categoricalCols=[*features], outputCol="features"
        )
        label = array_position(lit(classes), col("meal_type")) - 1
        model = NaiveBayes().fit(hasher.transform(train.withColumn("label", label)))
        predictions = model.transform(hasher.transform(df)).withColumn(
            "predicted_meal_type", get(lit(classes), col("prediction").cast("int"))
        )
    filled = when(has_valid_label, col("meal_type")).otherwise(
        col("predicted_meal_type")
    )
    return predictions.select(
        *output_cols, "predicted_meal_type", filled.alias("filled_meal_type")
    )


def height_imputation_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing heights with a regression model, improving on the per-gender mean.

    Returns one row per input row, with the predicted and filled heights. ``held_out`` rows are
    excluded from training and can be used for evaluation.
    """
    return predict_heights(read_table(spark, sf_dir, "members"))


def meal_type_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each entry one of the four meal types, imputing missing or invalid labels.

    Returns one row per entry, with the predicted and filled meal types. ``held_out`` rows are
    excluded from training and can be used for evaluation.
    """
    return predict_meal_types(get_staged_entries(spark, sf_dir))


def _value_with_missing_flag(
    col_name: str, low: float, high: float
) -> tuple[Column, Column]:
    """Return the value (zero if null or out of range) and a missing-value indicator feature."""
    is_valid = coalesce(col(col_name).between(low, high), lit(False))
    return when(is_valid, col(col_name)).otherwise(0), ~is_valid
