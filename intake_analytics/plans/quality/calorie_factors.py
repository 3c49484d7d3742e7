"""Validation of the calorie repair's assumed 4/4/9 kcal per gram against logged data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, isnotnull, sqrt

from intake_analytics.operators.joins import lookup
from intake_analytics.plans.weekly.cleaning import nullify_non_finite_amounts
from intake_analytics.schemas import NUTRIENT_COLUMNS, MACRO_COLUMNS
from intake_analytics.sources.tables import read_table

FACTORS = ("protein_factor", "carbs_factor", "fat_factor")
# A determinant below this fraction of the diagonal product is rounding noise: the macro columns
# are linearly dependent, so there is no unique solution.
_SINGULARITY_THRESHOLD = 1e-12


def fit_calorie_factors(uploads: DataFrame) -> DataFrame:
    """Fit the least-squares kcal per gram of each macro and compute the RMSE, per upload.

    The first pass aggregates the normal equations, which are solved with Cramer's rule. The second
    sums the squared residuals directly, because deriving them from the first-pass sums would cause
    catastrophic cancellation when the fit is close.
    """
    complete_rows = nullify_non_finite_amounts(uploads).dropna(
        subset=list(NUTRIENT_COLUMNS)
    )
    sums = complete_rows.groupBy("upload_date").agg(
        *(
            array(
                *(F.sum(col(nutrient) * col(macro)) for macro in MACRO_COLUMNS)
            ).alias(nutrient)
            for nutrient in NUTRIENT_COLUMNS
        )
    )
    protein, carbs, fat = (col(name) for name in MACRO_COLUMNS)
    determinant = _determinant(MACRO_COLUMNS)
    is_solvable = determinant > protein[0] * carbs[1] * fat[2] * _SINGULARITY_THRESHOLD
    solution = {
        factor: _determinant(
            ["calories" if name == macro else name for name in MACRO_COLUMNS]
        )
        / determinant
        for macro, factor in zip(MACRO_COLUMNS, FACTORS)
    }
    factors = (
        sums.filter(is_solvable).withColumns(solution).select("upload_date", *FACTORS)
    )
    residual = col("calories") - sum(
        col(macro) * col(name) for macro, name in zip(MACRO_COLUMNS, FACTORS)
    )
    is_complete = isnotnull(sum(col(name) for name in NUTRIENT_COLUMNS))
    return (
        nullify_non_finite_amounts(uploads)
        .join(lookup(factors), "upload_date", "left")
        .groupBy("upload_date")
        .agg(
            count_if(is_complete).alias("rows_used"),
            *(F.max(name).alias(name) for name in FACTORS),
            sqrt(avg(residual * residual)).alias("rmse"),
        )
    )


def calorie_factor_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the kcal per gram of each macro from each upload's logged calories.

    Returns one row per upload. Drift from 4/4/9 means the app and the calorie repair disagree.
    The factors are null when there is no unique solution.
    """
    return fit_calorie_factors(read_table(spark, sf_dir, "foodlog_uploads"))


def _determinant(array_columns: Sequence[str]) -> Column:
    """Return the determinant of the 3x3 matrix formed by three array columns."""
    a, b, c = ([col(name)[index] for index in range(3)] for name in array_columns)
    return (
        a[0] * (b[1] * c[2] - b[2] * c[1])
        - a[1] * (b[0] * c[2] - b[2] * c[0])
        + a[2] * (b[0] * c[1] - b[1] * c[0])
    )
