"""Linear models fitted with MLlib and returned as column expressions."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, exp, greatest, lit

# Minimal L2 regularization, so constant or duplicate features do not make the fit singular.
_RIDGE_PENALTY = 1e-4
_IRLS_ITERATIONS = 2


def fit_least_squares(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | float = 1.0,
) -> Column:
    """Return the least-squares prediction. Requires non-empty training data with no null features."""
    estimator = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    )
    return _linear_predictor(
        estimator.fit(_training_set(train_df, features, label, weight)), features
    )


def fit_median(
    train_df: DataFrame, features: Sequence[Column], label: Column, min_residual: float
) -> Column:
    """Approximate median regression using iteratively reweighted least squares (IRLS).

    Absolute residuals below ``min_residual`` all get the same weight.
    """
    prediction = fit_least_squares(train_df, features, label)
    for _ in range(_IRLS_ITERATIONS):
        weight = 1 / greatest(F.abs(label - prediction), lit(min_residual))
        prediction = fit_least_squares(train_df, features, label, weight)
    return prediction


def fit_probability(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the logistic regression probability, or the smoothed base rate if a class is absent."""
    total_count, positive_count = train_df.agg(count("*"), count_if(label)).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    estimator = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-5)
    model = estimator.fit(_training_set(train_df, features, label, 1.0))
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def _training_set(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | float,
) -> DataFrame:
    return train_df.select(
        array_to_vector(array(*(feature.cast("double") for feature in features))).alias(
            "features"
        ),
        label.cast("double").alias("label"),
        lit(weight).alias("weight"),
    )


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    coefs = model.coefficients.toArray().tolist()
    terms = (
        feature.cast("double") * coef
        for feature, coef in zip(features, coefs, strict=True)
    )
    return reduce(add, terms, lit(model.intercept))
