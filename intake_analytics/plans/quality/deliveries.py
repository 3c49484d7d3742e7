"""Pre-load validation of CSV deliveries, with actionable findings for the sender."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from intake_analytics.functions.csv_fields import is_null_marker
from intake_analytics.functions.numeric import finite
from intake_analytics.plans.weekly.ingestion import cast_delivery_rows
from intake_analytics.plans.weekly.tables import FOODLOG_FEED, MEMBER_FEED, Feed
from intake_analytics.schemas import MEMBERS_SCHEMA, PROFILE_COLUMNS
from intake_analytics.sources.deliveries import Delivery
from intake_analytics.sources.tables import read_table


def check_files(feed: Feed, delivery: Delivery) -> DataFrame:
    """Report each file's acceptance status, missing and extra columns, and malformed line count."""
    counts = (
        delivery.checked_lines()
        .groupBy("file")
        .agg(count("*").alias("lines"), count("problem").alias("problems"))
    )
    return delivery.headers.join(counts, "file", "left").select(
        lit(feed.name).alias("feed"),
        col("file").alias("file_id"),
        "accepted",
        array_join("missing", ",").alias("missing_columns"),
        array_join("extra", ",").alias("extra_columns"),
        zeroifnull("lines").alias("data_lines"),
        when(col("accepted"), zeroifnull("problems")).alias("malformed_lines"),
    )


def check_numbers(feed: Feed, delivery: Delivery) -> DataFrame:
    """Count missing values, valid values and cast failures per accepted file and numeric column."""
    cells = [
        struct(
            lit(name).alias("column_name"),
            col("texts")[name].alias("text"),
            isnotnull(name).alias("valid"),
        )
        for name in feed.numeric_columns
    ]
    is_missing = is_null_marker(col("text"))
    cast_failed = ~is_missing & ~col("valid")
    # Pre-aggregate valid and missing values so the string minimum runs over few rows.
    counts = (
        cast_delivery_rows(delivery)
        .select("file", inline(array(*cells)))
        .groupBy(
            "file",
            "column_name",
            "valid",
            when(cast_failed, col("text")).alias("failure"),
        )
        .agg(count("*").alias("cells"), count_if(is_missing).alias("missing"))
        .groupBy("file", "column_name")
        .agg(
            F.sum("missing").alias("missing_values"),
            F.sum(when(col("valid"), col("cells"))).alias("valid_values"),
            F.sum(when(isnotnull("failure"), col("cells"))).alias("failed_values"),
            F.min("failure").alias("smallest_failed"),
        )
    )
    expected = delivery.headers.filter("accepted").select(
        "file", explode(lit(feed.numeric_columns)).alias("column_name")
    )
    count_columns = ("missing_values", "valid_values", "failed_values")
    return expected.join(counts, ["file", "column_name"], "left").select(
        lit(feed.name).alias("feed"),
        col("file").alias("file_id"),
        "column_name",
        *(zeroifnull(name).alias(name) for name in count_columns),
        isnull("smallest_failed").alias("castable"),
        "smallest_failed",
    )


def diff_member_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the user IDs added, removed or changed between two member snapshots.

    An ID may have multiple rows; a column counts as changed if its set of distinct values differs.
    """
    combined = (
        old.select(*MEMBERS_SCHEMA.names, lit(1).alias("side"))
        .union(new.select(*MEMBERS_SCHEMA.names, lit(2)))
        .filter(isnotnull("user_id"))
        # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to equal strings.
        .withColumns({name: finite(name) + 0.0 for name in ("weight_kg", "height_cm")})
    )
    values = array(*(col(name).cast("string") for name in PROFILE_COLUMNS))
    is_unmatched = col("sides") != 3
    differences = (
        combined.select("user_id", "side", posexplode(values).alias("column", "value"))
        .groupBy("user_id", "column", "value")
        .agg(bit_or("side").alias("sides"))
        .groupBy("user_id")
        .agg(
            bit_or("sides").alias("sides"),
            *(
                bool_or(is_unmatched & (col("column") == index)).alias(name)
                for index, name in enumerate(PROFILE_COLUMNS)
            ),
        )
    )
    changed_columns = concat_ws(
        ",", *(when(col(name), name) for name in PROFILE_COLUMNS)
    )
    return differences.filter(changed_columns != "").select(
        "user_id",
        element_at(lit(["removed", "added", "changed"]), col("sides")).alias("change"),
        when(~is_unmatched, changed_columns).alias("changed_columns"),
    )


def upload_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which delivered files would be rejected, before anything is loaded.

    Returns one row per file across both feeds, with its missing and extra columns and its counts
    of data lines and malformed lines.
    """
    return _check_both_feeds(spark, sf_dir, check_files)


def upload_cast_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report values that would become null because they fail the numeric cast.

    Returns one row per accepted file and numeric column, with counts of missing, valid and failed
    values and one example of a failed value.
    """
    return _check_both_feeds(spark, sf_dir, check_numbers)


def member_snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview how loading the delivered member export would change the stored member list.

    Returns one row per ID that would be added, removed or changed, listing the changed columns.
    A rejected file appears as a bulk removal.
    """
    delivery = Delivery.from_line_table(
        read_table(spark, sf_dir, "member_csv"), MEMBERS_SCHEMA
    )
    return diff_member_lists(
        read_table(spark, sf_dir, "members"), cast_delivery_rows(delivery)
    )


def _check_both_feeds(
    spark: SparkSession, sf_dir: str, check: Callable[[Feed, Delivery], DataFrame]
) -> DataFrame:
    members, foodlog = (
        check(
            feed,
            Delivery.from_line_table(read_table(spark, sf_dir, table), feed.schema),
        )
        for feed, table in ((MEMBER_FEED, "member_csv"), (FOODLOG_FEED, "foodlog_csv"))
    )
    return members.union(foodlog)
