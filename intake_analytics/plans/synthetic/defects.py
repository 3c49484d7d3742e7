"""Seeded, reproducible defect injection for testing the cleaning rules on any dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from intake_analytics.functions.columns import move_to_front
from intake_analytics.functions.draws import DEFAULT_SEED, KeyedRandom
from intake_analytics.functions.numeric import round_half_even
from intake_analytics.functions.text import log_id, parse_log_number
from intake_analytics.operators.numbering import number_duplicates, add_row_numbers
from intake_analytics.operators.sampling import sample_rows
from intake_analytics.sources.scratch import materialize
from intake_analytics.sources.tables import read_table

# Default defect rates and the range of scale factors for calorie noise.
NULL_FRACTION = 0.02
DUPLICATE_FRACTION = 0.01
NOISE_PROBABILITY = 0.10
NOISE_FACTORS = (0.75, 1.30)


def blank_profiles(
    members: DataFrame, fraction: float = NULL_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Null out exactly ``fraction`` of the heights and activity levels, sampled independently.

    The original columns are preserved; results are added as flags and ``new_`` columns.
    """
    columns_by_flag = {
        "height_blanked": "height_cm",
        "activity_blanked": "activity_level",
    }
    keyed = materialize(_with_sampling_keys(members, list(columns_by_flag), seed))
    row_count = keyed.count()

    def is_sampled(key_col: str) -> Column:
        cutoff = sample_rows(keyed.select(key_col), key_col, fraction, row_count).agg(
            F.max(key_col)
        )
        return coalesce(col(key_col) <= cutoff.scalar(), lit(False))

    flags = {flag: is_sampled(flag) for flag in columns_by_flag}
    nullified = {
        f"new_{name}": when(~col(flag), col(name))
        for flag, name in columns_by_flag.items()
    }
    return keyed.withColumns(flags).withColumns(nullified)


def distort_calories(
    submissions: DataFrame,
    probability: float = NOISE_PROBABILITY,
    factors: tuple[float, float] = NOISE_FACTORS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag rows as ``perturbed`` with ``probability`` and randomly scale their ``noisy_calories``."""
    rng = KeyedRandom(seed, submissions.columns)
    scaled = round_half_even(col("calories") * rng.uniform("factor", *factors))
    return submissions.withColumn(
        "perturbed", rng.uniform("perturb") < probability
    ).withColumn(
        "noisy_calories", when(col("perturbed"), scaled).otherwise(col("calories"))
    )


def resubmit(
    submissions: DataFrame,
    fraction: float = DUPLICATE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Duplicate exactly ``fraction`` of the rows with the next unused IDs, flagged ``is_copy``."""
    max_log_number = submissions.agg(
        zeroifnull(F.max(parse_log_number("log_id")))
    ).scalar()
    keyed = _with_sampling_keys(submissions, ["resubmit"], seed)
    duplicates = (
        sample_rows(keyed, "resubmit", fraction, submissions.count())
        .withColumn("log_id", log_id(max_log_number + col("draw_no")))
        .select(*submissions.columns, lit(True))
    )
    return submissions.withColumn("is_copy", lit(False)).union(duplicates)


def add_sequential_log_ids(
    submissions: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add a gap-free ``new_log_id``, ordered by ``order_by`` and then the remaining columns."""
    numbered = add_row_numbers(
        submissions, move_to_front(order_by, submissions.columns), "new_log_id"
    )
    return numbered.withColumn("new_log_id", log_id("new_log_id"))


def inject_nulls(
    spark: SparkSession,
    sf_dir: str,
    fraction: float = NULL_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject null heights and activity levels to evaluate imputation against the true values.

    Returns every original member row, with the flags and modified values as extra columns.
    """
    return blank_profiles(read_table(spark, sf_dir, "members"), fraction, seed)


def inject_calorie_noise(
    spark: SparkSession,
    sf_dir: str,
    fraction: float = NOISE_PROBABILITY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject calorie noise to measure how many errors the repair step detects.

    Returns every original submission, with a flag and the noisy value as extra columns.
    """
    return distort_calories(
        read_table(spark, sf_dir, "foodlog_week"), fraction, seed=seed
    )


def inject_duplicates(
    spark: SparkSession,
    sf_dir: str,
    fraction: float = DUPLICATE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject duplicate rows with new log IDs to test deduplication in staging.

    Returns all submissions plus duplicates of exactly ``fraction`` of them, flagged ``is_copy``.
    """
    return resubmit(read_table(spark, sf_dir, "foodlog_week"), fraction, seed)


def assign_log_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Renumber the upload archive, whose original IDs have gaps, nulls and duplicates.

    Every row gets a sequential ``new_log_id`` ordered by upload date, timestamp and user,
    regardless of the input row order.
    """
    uploads = read_table(spark, sf_dir, "foodlog_uploads")
    return add_sequential_log_ids(uploads, ["upload_date", "timestamp", "user_id"])


def _with_sampling_keys(df: DataFrame, key_cols: Sequence[str], seed: int) -> DataFrame:
    """Add a random sampling key for each name in ``key_cols``; duplicate rows get distinct keys."""
    numbered = number_duplicates(df, "copy_no")
    rng = KeyedRandom(seed, numbered.columns)
    sampling_keys = {name: rng.ticket(name) for name in key_cols}
    return numbered.withColumns(sampling_keys).drop("copy_no")
