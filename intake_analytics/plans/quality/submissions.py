"""Submission quality checks: duplicates, near-duplicates, edit lineage and orphan rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from intake_analytics.functions.dates import epoch_seconds, parse_timestamp_date
from intake_analytics.operators.components import connected_components
from intake_analytics.operators.dedup import group_by_with_hash
from intake_analytics.operators.joins import join_null_safe, lookup
from intake_analytics.operators.sequences import find_events_within_gap
from intake_analytics.plans.weekly.cleaning import nullify_non_finite_amounts
from intake_analytics.plans.weekly.report import get_staged_entries
from intake_analytics.schemas import NUTRIENT_COLUMNS, ENTRY_KEY
from intake_analytics.sources.tables import read_table

NEAR_DUPLICATE_SECONDS = 120


def find_duplicates(submissions: DataFrame) -> DataFrame:
    """Return each duplicated entry with its retained log ID and whether its copies conflict."""
    # Duplicates are rare, so find candidates by counting key hashes, which shuffles less data.
    hashed = nullify_non_finite_amounts(submissions).withColumn(
        "entry", xxhash64(*ENTRY_KEY)
    )
    duplicate_hashes = (
        hashed.groupBy("entry").count().filter(col("count") > 1).select("entry")
    )
    payload = struct("meal_type", *NUTRIENT_COLUMNS)
    return (
        hashed.join(lookup(duplicate_hashes), "entry", "left_semi")
        .groupBy(*ENTRY_KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct("log_id").alias("log_ids"),
            F.min("log_id").alias("kept_log_id"),
            (F.min(payload) != F.max(payload)).alias("conflicting"),
        )
        .filter(col("copies") > 1)
    )


def find_near_duplicates(
    entries: DataFrame, max_gap_seconds: int = NEAR_DUPLICATE_SECONDS
) -> DataFrame:
    """Return cleaned entries that repeat the same user and food within ``max_gap_seconds``."""
    keys = ["user_id", "food_item"]
    events = entries.dropna(subset=[*keys, "timestamp"]).select(
        *keys, "timestamp", "log_id", epoch_seconds("timestamp").alias("second")
    )
    return find_events_within_gap(
        events, keys, "second", max_gap_seconds, carry="log_id"
    ).select(
        *keys, "timestamp", "log_id", "previous_log_id", col("gap").alias("gap_seconds")
    )


def reconcile_users(members: DataFrame, submissions: DataFrame) -> DataFrame:
    """Count member and food log rows per user ID and classify each ID's match status."""
    member_rows = col("member_rows")
    log_rows = col("log_rows")
    coverage = (
        when(isnull("user_id"), "no_id")
        .when(member_rows == 0, "no_member")
        .when(log_rows == 0, "no_logs")
        .otherwise("matched")
    )
    return (
        members.select("user_id", lit(True).alias("listed"))
        .union(submissions.select("user_id", lit(False)))
        .groupBy("user_id")
        .agg(
            count_if("listed").alias("member_rows"),
            count_if(~col("listed")).alias("log_rows"),
        )
        .withColumn("coverage", coverage)
        .withColumn("listed_twice", isnotnull("user_id") & (member_rows > 1))
    )


def profile_upload_quality(members: DataFrame, uploads: DataFrame) -> DataFrame:
    """Count duplicates, resent and new entries, date anomalies and orphan rows per upload."""
    entry_upload_dates = group_by_with_hash(uploads, ENTRY_KEY).agg(
        collect_set("upload_date").alias("dates")
    )
    entry_counts = (
        entry_upload_dates.withColumn("first", array_min("dates"))
        .withColumn("upload_date", explode("dates"))
        .groupBy("upload_date")
        .agg(
            count_if(col("upload_date") > col("first")).alias("resent_entries"),
            count_if(col("upload_date") == col("first")).alias("new_entries"),
        )
    )
    age_days = col("age_days")
    count_exprs = {
        "raw_rows": count("*"),
        "undated_rows": count_if(age_days.isNull()),
        "late_rows": count_if(age_days > 7),
        "future_rows": count_if(age_days <= 0),
    }
    known_users = members.select("user_id", lit(True).alias("known")).distinct()
    unknown_user_rows = when(col("known"), 0).otherwise(col("raw_rows"))
    row_counts = (
        uploads.withColumn(
            "age_days", datediff("upload_date", parse_timestamp_date("timestamp"))
        )
        .groupBy("upload_date", "user_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .join(known_users, "user_id", "left")
        .groupBy("upload_date")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.sum(unknown_user_rows).alias("unknown_user_rows"),
        )
    )
    duplicate_count = col("raw_rows") - col("resent_entries") - col("new_entries")
    return row_counts.join(entry_counts, "upload_date").select(
        "upload_date",
        "raw_rows",
        duplicate_count.alias("duplicate_rows"),
        "resent_entries",
        "new_entries",
        "undated_rows",
        "late_rows",
        "future_rows",
        "unknown_user_rows",
    )


def find_lineage_groups(uploads: DataFrame) -> DataFrame:
    """Group log IDs for the same meal into connected components, excluding singletons.

    IDs that share an entry key are connected, and an edited ID connects every key it has had.
    Linking each ID to its entry's minimum ID gives the same components as linking all pairs.
    """
    uploads_with_id = uploads.filter(isnotnull("log_id"))
    multi_id_entries = (
        group_by_with_hash(uploads_with_id, ENTRY_KEY)
        .agg(F.min("log_id").alias("first_id"), F.max("log_id").alias("last_id"))
        .filter(col("first_id") < col("last_id"))
        .select(*ENTRY_KEY, "first_id")
    )
    edges = join_null_safe(uploads_with_id, lookup(multi_id_entries), ENTRY_KEY).select(
        "log_id", "first_id"
    )
    groups = connected_components(edges).toDF("log_id", "root_log_id")
    sizes = groups.groupBy("root_log_id").agg(count("*").alias("group_size"))
    return groups.join(lookup(sizes), "root_log_id").select(
        "log_id", "root_log_id", "group_size"
    )


def duplicate_submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report entries that were submitted more than once this week.

    Returns one row per entry with its copy count and the log ID that staging retains.
    ``conflicting`` flags entries whose copies differ in meal type or nutrient values.
    """
    return find_duplicates(read_table(spark, sf_dir, "foodlog_week"))


def near_duplicate_submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report entries that are likely accidental double submissions.

    Returns one row per entry that repeats the same user and food within two minutes, with the
    previous entry's log ID. Staging keeps both because their timestamps differ.
    """
    return find_near_duplicates(get_staged_entries(spark, sf_dir))


def member_log_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile user IDs between the member list and the week's food log.

    Returns one row per ID in either table, with its row count in each. This identifies members
    with no logs, duplicate members and orphan submissions that are excluded from reports.
    """
    members = read_table(spark, sf_dir, "members")
    return reconcile_users(members, read_table(spark, sf_dir, "foodlog_week"))


def upload_quality_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report data quality metrics for the food log feed, with one row per upload.

    Raw row counts are split into duplicates, resent entries and new entries. Undated, late,
    future-dated and unknown-user rows are counted independently of that split.
    """
    members = read_table(spark, sf_dir, "members")
    return profile_upload_quality(members, read_table(spark, sf_dir, "foodlog_uploads"))


def entry_lineage_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group log IDs that refer to the same meal across edits and resubmissions.

    Returns one row per ID that is linked to another, with its group's minimum ID and size.
    """
    return find_lineage_groups(read_table(spark, sf_dir, "foodlog_uploads"))
