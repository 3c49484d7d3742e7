"""Build the weekly member report and its summary by goal."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from intake_analytics.functions import compliance
from intake_analytics.functions.dates import count_distinct_days, week_start
from intake_analytics.functions.numeric import (
    exact_mean,
    split_for_exact_sum,
    exact_ratio,
    combine_partial_sums,
    apply_as_decimal,
    round_half_away,
    rounded_percent,
)
from intake_analytics.functions.nutrition import macro_calories, macro_energy
from intake_analytics.operators.joins import splittable
from intake_analytics.plans.weekly.cleaning import clean_foodlog, clean_members
from intake_analytics.plans.weekly.staging import write_staging
from intake_analytics.plans.weekly.tables import (
    INSIGHTS,
    REPORT,
    STAGED_FOODLOG,
    STAGED_MEMBERS,
)
from intake_analytics.schemas import NUTRIENT_COLUMNS, MACRO_COLUMNS
from intake_analytics.sources.database import Database
from intake_analytics.sources.store import Store
from intake_analytics.sources.tables import read_table


def get_run_timestamp() -> str:
    """Return the processing time used to tag a run's rows, independent of the data's week."""
    return datetime.now().isoformat(sep=" ", timespec="seconds")


def aggregate_weekly_totals(entries: DataFrame) -> DataFrame:
    """Aggregate all entries into per-user totals, daily average, days logged and mismatch rate.

    The average covers days with non-null calories, and undated entries count as one extra day.
    Days and flags are counted along with the sums, so the log is scanned and shuffled once.
    """
    has_calories = isnotnull("calories")
    undated_day_count = bool_or(has_calories & isnull("date")).cast("int")
    weekly_partials = entries.groupBy("user_id", week_start("date")).agg(
        *(
            array(*map(F.sum, split_for_exact_sum(name))).alias(name)
            for name in NUTRIENT_COLUMNS
        ),
        count_distinct_days("date").alias("days"),
        (
            count_distinct_days(when(has_calories, col("date"))) + undated_day_count
        ).alias("calorie_days"),
        count("*").alias("entries"),
        count_if("macro_mismatch").alias("mismatches"),
    )
    partial_sums = {
        name: [F.sum(col(name)[i]) for i in range(3)] for name in NUTRIENT_COLUMNS
    }
    totals = weekly_partials.groupBy("user_id").agg(
        *(
            combine_partial_sums(*sums).alias(name)
            for name, sums in partial_sums.items()
        ),
        *(
            F.sum(name).alias(name)
            for name in ("days", "calorie_days", "entries", "mismatches")
        ),
    )
    return totals.select(
        "user_id",
        *(round_half_away(name).alias(f"weekly_{name}") for name in NUTRIENT_COLUMNS),
        round_half_away(exact_ratio("calories", "calorie_days")).alias(
            "avg_daily_calories"
        ),
        col("days").alias("days_logged"),
        rounded_percent("mismatches", "entries").alias("data_quality_mismatch_pct"),
    )


def macro_shares() -> dict[str, Column]:
    """Return each macro's percentage of total energy, from ``aggregate_weekly_totals`` grams."""
    gram_columns = [f"weekly_{name}" for name in MACRO_COLUMNS]
    (protein, carbs, fat), total = macro_calories(*gram_columns), apply_as_decimal(
        macro_energy, *gram_columns
    )
    return {
        "macro_protein_pct": rounded_percent(protein, total),
        "macro_carbs_pct": rounded_percent(carbs, total),
        "macro_fat_pct": rounded_percent(fat, total),
    }


def weekly_status_columns() -> dict[str, Column]:
    """Derive target, delta and status from ``weekly_calories`` and ``daily_calorie_target``."""
    target = compliance.weekly_target("daily_calorie_target")
    return {
        "weekly_calorie_target": target,
        "weekly_calorie_delta": compliance.calorie_delta("weekly_calories", target),
        "goal_status": compliance.goal_status("weekly_calories", target),
    }


def build_report(
    members: DataFrame, entries: DataFrame, run_timestamp: str
) -> DataFrame:
    """Build one report row per staged member row, treating all staged entries as one week.

    A member without entries gets null totals, the status ``deficit`` and no message.
    """
    message = compliance.feedback_message(
        "goal_status",
        "weekly_calorie_delta",
        "avg_daily_calories",
        "daily_calorie_target",
        "goal",
    )
    return (
        members.join(splittable(aggregate_weekly_totals(entries)), "user_id", "left")
        .withColumns(weekly_status_columns() | macro_shares())
        .withColumns(
            {"feedback_message": message, "week_processed": lit(run_timestamp)}
        )
        .select(REPORT.schema.names)
    )


def build_insights(report: DataFrame, run_timestamp: str) -> DataFrame:
    """Compute unweighted averages, status counts, compliance rate and rating for each goal."""
    return (
        report.groupBy("goal")
        .agg(
            *compliance.status_counts("goal_status"),
            round_half_away(exact_mean("avg_daily_calories"), 0).alias(
                "avg_daily_kcal"
            ),
            round_half_away(exact_mean("daily_calorie_target"), 0).alias(
                "avg_daily_target"
            ),
            round_half_away(exact_mean("weekly_calorie_delta"), 0).alias(
                "avg_weekly_delta"
            ),
            round_half_away(exact_mean("days_logged"), 1).alias("avg_days_logged"),
            lit(run_timestamp).alias("week_processed"),
        )
        .withColumns(compliance.compliance_rating("users_on_track", "total_users"))
        .select(INSIGHTS.schema.names)
    )


def rebuild_report(store: Store | Database, run_timestamp: str) -> int:
    """Rebuild the report from the two staging tables and overwrite the report table."""
    report = build_report(
        store.read(STAGED_MEMBERS), store.read(STAGED_FOODLOG), run_timestamp
    )
    return store_report(store, report)


def store_report(store: Store | Database, report: DataFrame) -> int:
    """Overwrite the report table, sorting each file by user to enable data skipping on lookups."""
    return store.replace(REPORT, report.sortWithinPartitions("user_id"))


def write_insights(store: Store | Database, run_timestamp: str) -> int:
    """Rebuild the insights from the stored report and overwrite the insights table."""
    return store.replace(INSIGHTS, build_insights(store.read(REPORT), run_timestamp))


def get_staged_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and clean the members table from a source directory."""
    return clean_members(read_table(spark, source_dir, "members"))


def get_staged_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and clean the current week's food log from a source directory."""
    return clean_foodlog(read_table(spark, source_dir, "foodlog_week"))


def build_current_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the report lazily from a source directory, so Spark can prune unused columns."""
    return build_report(
        get_staged_members(spark, source_dir),
        get_staged_entries(spark, source_dir),
        get_run_timestamp(),
    )


def weekly_member_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage both raw tables, then store and return the report for members and coaches.

    The result has one row per member row, ordered by user, with intake totals, macro split,
    comparison against target, percentage of repaired entries and feedback message.
    """
    store = Store.scratch(spark)
    members = read_table(spark, sf_dir, "members")
    write_staging(store, members, read_table(spark, sf_dir, "foodlog_week"))
    rebuild_report(store, get_run_timestamp())
    return store.read(REPORT).orderBy(asc_nulls_last("user_id"))


def feedback_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each member's weekly feedback message, one row per report row.

    The message is null if the member has no entries, no target or no goal.
    """
    report = build_current_report(spark, sf_dir)
    return report.select("user_id", "goal", "goal_status", "feedback_message")
