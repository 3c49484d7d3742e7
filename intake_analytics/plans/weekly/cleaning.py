"""Cleaning rules for members and food logs, shared by batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from intake_analytics.functions import nutrition
from intake_analytics.functions.columns import with_pushdown_barrier
from intake_analytics.functions.dates import (
    calendar_parts,
    parse_date,
    parse_timestamp_date,
    parse_timestamp,
)
from intake_analytics.functions.numeric import finite
from intake_analytics.operators.dedup import deduplicate
from intake_analytics.operators.imputation import fill_with_group_mean
from intake_analytics.schemas import (
    NUTRIENT_COLUMNS,
    ENTRY_KEY,
    FOODLOG_SCHEMA,
    MACRO_COLUMNS,
)


def clean_members(members: DataFrame) -> DataFrame:
    """Impute heights and activity levels, parse join dates and add ``daily_calorie_target``.

    No rows are dropped, and labels are not normalized: ``Male`` and ``male`` are distinct values.
    """
    members = members.withColumn("weight_kg", finite("weight_kg"))
    return fill_activity_levels(fill_heights(members)).withColumns(
        {
            "join_date": parse_date("join_date").cast("timestamp_ntz"),
            "daily_calorie_target": profile_target(),
        }
    )


def fill_heights(members: DataFrame) -> DataFrame:
    """Impute missing heights with the mean height for the member's gender."""
    return fill_with_group_mean(members, "height_cm", by="gender")


def fill_activity_levels(members: DataFrame) -> DataFrame:
    """Default missing activity levels to moderate."""
    return members.fillna({"activity_level": nutrition.DEFAULT_ACTIVITY})


def profile_bmr() -> Column:
    """Compute the basal metabolic rate (BMR) from the member profile columns."""
    return nutrition.basal_rate("gender", "weight_kg", "height_cm", "age")


def profile_tdee() -> Column:
    """Compute the total daily energy expenditure (TDEE) from the member profile columns."""
    return nutrition.energy_expenditure(profile_bmr(), "activity_level")


def profile_target() -> Column:
    """Compute the daily calorie target; null unless age, weight and height are all finite."""
    return nutrition.calorie_target(profile_tdee(), "goal")


def clean_foodlog(submissions: DataFrame) -> DataFrame:
    """Deduplicate raw submissions into entries, repair calories and add calendar columns.

    Entries with an unparseable timestamp, an unknown user or a date outside the week are retained.
    """
    return repair_and_parse_entries(deduplicate_submissions(submissions))


def repair_and_parse_entries(entries: DataFrame) -> DataFrame:
    """Repair calories, parse timestamps and add calendar columns to deduplicated entries."""
    return (
        repair_calories(entries)
        .withColumn("timestamp", parse_timestamp("timestamp"))
        .withColumns(calendar_parts("timestamp"))
    )


def nullify_non_finite_amounts(submissions: DataFrame) -> DataFrame:
    """Replace NaN and infinite calorie and macro values with null."""
    return submissions.withColumns({name: finite(name) for name in NUTRIENT_COLUMNS})


def deduplicate_submissions(submissions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate by entry key, keeping the lowest ``log_id`` since IDs increase over time.

    ``extra_aggs`` are additional aggregates computed over all rows with the same key.
    """
    sanitized = nullify_non_finite_amounts(submissions.select(FOODLOG_SCHEMA.names))
    return deduplicate(sanitized, ENTRY_KEY, also=extra_aggs, mostly_unique=True)


def flag_mismatches(entries: DataFrame) -> DataFrame:
    """Add ``calories_from_macros`` and set ``macro_mismatch`` where logged calories disagree."""
    derived = entries.withColumn(
        "calories_from_macros", nutrition.calories_from_macros(*MACRO_COLUMNS)
    )
    is_mismatch = nutrition.is_mismatch("calories", "calories_from_macros")
    return derived.withColumn("macro_mismatch", is_mismatch)


def repair_calories(entries: DataFrame) -> DataFrame:
    """Flag mismatched rows and replace their logged calories with ``calories_from_macros``."""
    repaired = when(col("macro_mismatch"), col("calories_from_macros"))
    return flag_mismatches(entries).withColumn(
        "calories", repaired.otherwise(col("calories"))
    )


def dated_submissions(submissions: DataFrame) -> DataFrame:
    """Return raw submissions that have a user ID and a parseable timestamp, adding ``date``."""
    dated = submissions.withColumn(
        "date", with_pushdown_barrier(parse_timestamp_date("timestamp"))
    )
    return dated.filter(isnotnull("user_id") & isnotnull("date"))


def is_raw_mismatch() -> Column:
    """Check whether a raw submission's calories disagree with its unrounded macro energy."""
    calories, *macros = (finite(name) for name in NUTRIENT_COLUMNS)
    return nutrition.is_mismatch(calories, nutrition.macro_energy(*macros))


def find_unparseable_dates(members: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return each unparseable join date or timestamp with its row count and minimum user ID."""

    def find_parse_failures(df: DataFrame, column: str, parsed: Column) -> DataFrame:
        return df.filter(isnotnull(column) & parsed.isNull()).select(
            lit(column).alias("column_name"), col(column).alias("bad_text"), "user_id"
        )

    return (
        find_parse_failures(members, "join_date", parse_date("join_date"))
        .union(
            find_parse_failures(submissions, "timestamp", parse_timestamp("timestamp"))
        )
        .groupBy("column_name", "bad_text")
        .agg(count("*").alias("row_count"), F.min("user_id").alias("first_user_id"))
    )
