"""Food popularity: top foods per segment, heavy hitters and frequent itemsets."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    count,
    desc,
    get,
    inline,
    isnotnull,
    lit,
    row_number,
)

from intake_analytics.functions.numeric import exact_sum
from intake_analytics.operators.baskets import frequent_sets
from intake_analytics.operators.joins import lookup
from intake_analytics.plans.weekly.cleaning import dated_submissions
from intake_analytics.plans.weekly.report import (
    build_report,
    get_staged_entries,
    get_staged_members,
    get_run_timestamp,
)
from intake_analytics.sources.scratch import materialize
from intake_analytics.sources.tables import read_table

# This sketch size bounds the count error to 0.03% of the rows, regardless of input order.
_MAX_TRACKED_NAMES = 10_000


def rank_foods(report: DataFrame, entries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequently logged foods per goal and status."""
    user_segments = lookup(report.select("user_id", "goal", "goal_status").distinct())
    rank_window = Window.partitionBy("goal", "goal_status").orderBy(
        desc("entries"), "food_item"
    )
    # Spark pushes the rank limit down into each task before the window shuffle.
    return (
        entries.filter(isnotnull("food_item"))
        .groupBy("user_id", "food_item")
        .agg(count("*").alias("entries"), exact_sum("calories").alias("calories"))
        .join(user_segments, "user_id")
        .groupBy("goal", "goal_status", "food_item")
        .agg(
            F.sum("entries").alias("entries"),
            count("*").alias("users"),
            exact_sum("calories").alias("total_calories"),
        )
        .withColumn("food_rank", row_number().over(rank_window))
        .filter(col("food_rank") <= top_n)
        .select(
            "goal",
            "goal_status",
            "food_rank",
            "food_item",
            "entries",
            "users",
            "total_calories",
        )
    )


def estimate_frequent_names(uploads: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the names whose estimated share of an upload's rows is at least ``min_share``.

    The default returns every name above 0.5% and none below 0.4%. Only fixed-size sketches are
    shuffled, regardless of the cardinality of the free-text names.
    """
    top_k = lit(math.ceil(2 / min_share))
    sketch = call_function(
        "approx_top_k", col("food_item"), top_k, lit(_MAX_TRACKED_NAMES)
    )
    return (
        uploads.filter(isnotnull("food_item"))
        .groupBy("upload_date")
        .agg(sketch.alias("names"), count("*").alias("total_rows"))
        .select(
            "upload_date",
            inline("names").alias("food_item", "estimated_rows"),
            "total_rows",
        )
        .filter(col("estimated_rows") >= col("total_rows") * min_share)
    )


def find_frequent_itemsets(
    submissions: DataFrame, catalog: DataFrame, inverse_min_support: int = 1000
) -> DataFrame:
    """Find frequent pairs and triples of catalogue foods, with one basket per logged user-day.

    The minimum support is ``1 / inverse_min_support``.
    """
    baskets = (
        dated_submissions(submissions)
        .join(lookup(catalog.select("food_item")), "food_item", "left_semi")
        .groupBy("user_id", "date")
        .agg(collect_set("food_item").alias("items"))
    )
    food_cols = (get("items", i).alias(f"food_{i + 1}") for i in range(3))
    return frequent_sets(baskets, inverse_min_support).select(
        *food_cols, "baskets", "support", "lift"
    )


def top_foods_by_goal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the most frequently logged foods among members who meet or miss each goal.

    Returns the top ten per goal and status by this week's entry count, with user counts and total
    calories.
    """
    entries = materialize(
        get_staged_entries(spark, sf_dir).drop("log_id", "timestamp", "weekday")
    )
    return rank_foods(
        build_report(get_staged_members(spark, sf_dir), entries, get_run_timestamp()),
        entries,
    )


def approx_frequent_foods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the most frequent food names in each upload without counting every rare name.

    Returns one row per upload and name that accounts for roughly 0.5% or more of its rows.
    """
    return estimate_frequent_names(read_table(spark, sf_dir, "foodlog_uploads"))


def frequent_food_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find catalogue foods that co-occur in a user's day, for menus and recommendations.

    Returns one row per pair or triple with at least 0.1% support. A ``lift`` above 1 means the
    foods co-occur more often than expected by chance.
    """
    uploads = read_table(spark, sf_dir, "foodlog_uploads")
    return find_frequent_itemsets(uploads, read_table(spark, sf_dir, "food_catalog"))
