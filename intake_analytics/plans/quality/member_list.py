"""Checks for member list errors that distort targets or exclude entries from the report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    lower,
    median,
    struct,
    trim,
    upper,
    when,
)

from intake_analytics.functions.numeric import exact_sum, finite, round_half_even
from intake_analytics.functions.nutrition import ACTIVITY_FACTORS, GOAL_ADJUSTMENTS
from intake_analytics.operators.joins import splittable
from intake_analytics.plans.analysis.intake import daily_weigh_ins
from intake_analytics.plans.weekly.cleaning import clean_members, profile_target
from intake_analytics.plans.weekly.report import get_staged_entries
from intake_analytics.sources.tables import read_table

PLAUSIBLE_RANGES = {"age": (14, 100), "weight_kg": (30, 300), "height_cm": (120, 230)}
KNOWN_LABELS = {
    "gender": ("female", "male", "other"),
    "goal": (*GOAL_ADJUSTMENTS, "maintenance"),
    "activity_level": tuple(ACTIVITY_FACTORS),
}
KG_PER_POUND = 0.45359237
# Relative tolerance for matching a weight to the member's median weigh-in.
_WEIGHT_MATCH_TOLERANCE = 0.2
_HIGH_BMI_THRESHOLD = 45


def validate_profiles(members: DataFrame, weigh_ins: DataFrame) -> DataFrame:
    """Return one row per suspect value in the raw member list, with a likely correction if any.

    Cleaning uses values as entered, so a height in metres or the label ``Male`` produces a wrong
    target. ``corrected_target`` is the target with only this value replaced by ``suggested``.

    A weight is flagged ``in_pounds`` only if the member's weigh-ins confirm it. A very high weight
    that matches them in neither unit is flagged ``unusual_for_height``, with no suggestion.
    """
    median_weights = weigh_ins.groupBy("user_id").agg(
        median("weight_kg").alias("usual_kg")
    )
    members = members.join(splittable(median_weights), "user_id", "left")
    age, weight, height = (finite(name) for name in PLAUSIBLE_RANGES)
    converted_height = round_half_even(height * 100)
    in_metres = _is_plausible("height_cm", converted_height)
    valid_height = when(in_metres, converted_height).when(
        _is_plausible("height_cm", height), height
    )
    in_pounds = _matches_usual_weight(weight * KG_PER_POUND)
    is_outlier = (
        weight / (valid_height / 100) ** 2 >= _HIGH_BMI_THRESHOLD
    ) & ~_matches_usual_weight(weight)
    weight_problem = coalesce(
        _out_of_range("weight_kg", weight), when(is_outlier, "unusual_for_height")
    )
    findings = array(
        _build_finding("age", _out_of_range("age", age)),
        _build_finding(
            "weight_kg",
            when(in_pounds, "in_pounds").otherwise(weight_problem),
            when(in_pounds, round_half_even(weight * KG_PER_POUND)),
        ),
        _build_finding(
            "height_cm",
            when(in_metres, "in_metres").otherwise(_out_of_range("height_cm", height)),
            when(in_metres, converted_height),
        ),
        *(_validate_label(name) for name in KNOWN_LABELS),
    )

    def apply_correction(name: str) -> Column:
        suggested = when(col("column_name") == name, col("suggested"))
        return coalesce(suggested.cast(members.schema[name].dataType), name)

    return (
        clean_members(members.withColumn("findings", findings))
        .select("*", inline("findings"))
        .filter(isnotnull("problem"))
        .withColumns(
            {name: apply_correction(name) for name in PLAUSIBLE_RANGES | KNOWN_LABELS}
        )
        .select(
            "user_id",
            "column_name",
            "problem",
            "entered",
            "suggested",
            "daily_calorie_target",
            when(isnotnull("suggested"), profile_target()).alias("corrected_target"),
        )
    )


def classify_orphan_entries(
    members: DataFrame, updates: DataFrame, entries: DataFrame
) -> DataFrame:
    """Aggregate orphan entries per user ID missing from the member list and classify the cause.

    * ``mistyped_id``: the ID differs from ``likely_member`` only in case or surrounding spaces.
    * ``not_yet_listed``: the ID appears in member updates, so the member list is stale.
    * ``unknown``: neither applies.
    """
    normalized_id = upper(trim("user_id")).alias("loose_id")
    match_candidates = members.groupBy(normalized_id).agg(
        F.min("user_id").alias("likely_member")
    )
    registered = updates.select("user_id", lit(True).alias("registered")).distinct()
    cause = (
        when(isnotnull("likely_member"), "mistyped_id")
        .when(col("registered"), "not_yet_listed")
        .otherwise("unknown")
    )
    return (
        entries.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("entries"), exact_sum("calories").alias("calories"))
        .join(members.select("user_id").distinct(), "user_id", "left_anti")
        .select("*", normalized_id)
        .join(registered, "user_id", "left")
        .join(splittable(match_candidates), "loose_id", "left")
        .select("user_id", cause.alias("cause"), "likely_member", "entries", "calories")
    )


def implausible_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find profile values that are in the wrong unit, out of range or misspelt, for support to fix.

    Returns one row per suspect value, with the target before and after the suggested correction.
    """
    members, updates = (
        read_table(spark, sf_dir, name) for name in ("members", "member_updates")
    )
    return validate_profiles(members, daily_weigh_ins(updates))


def unclaimed_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explain why orphan entries are excluded from the report.

    Returns one row per logged user ID missing from the member list, with its entry count, total
    calories and cause (mistyped, not yet listed or unknown).
    """
    members, updates = (
        read_table(spark, sf_dir, name) for name in ("members", "member_updates")
    )
    return classify_orphan_entries(members, updates, get_staged_entries(spark, sf_dir))


def _matches_usual_weight(weight_kg: Column) -> Column:
    median_kg = col("usual_kg")
    return coalesce(
        F.abs(weight_kg - median_kg) < median_kg * _WEIGHT_MATCH_TOLERANCE, lit(False)
    )


def _is_plausible(name: str, value: Column) -> Column:
    return value.between(*PLAUSIBLE_RANGES[name])


def _out_of_range(name: str, value: Column) -> Column:
    return when(~_is_plausible(name, value), "out_of_range")


def _validate_label(name: str) -> Column:
    allowed = KNOWN_LABELS[name]
    normalized = lower(trim(name))
    problem = when(normalized.isin(*allowed), "misspelt").otherwise("unknown_label")
    return _build_finding(
        name,
        when(~col(name).isin(*allowed), problem),
        when(normalized.isin(*allowed), normalized),
    )


def _build_finding(
    name: str, problem: Column, suggested: Column | None = None
) -> Column:
    return struct(
        lit(name).alias("column_name"),
        problem.alias("problem"),
        col(name).cast("string").alias("entered"),
        lit(suggested).cast("string").alias("suggested"),
    )
