"""Portion size analyses: typical calories per food, catalogue comparison and per-user factors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    zeroifnull,
)

from intake_analytics.functions.numeric import finite, percent
from intake_analytics.functions.nutrition import macro_energy
from intake_analytics.operators.clipping import clip_outliers
from intake_analytics.operators.joins import laid_out, lookup
from intake_analytics.operators.ranking import exact_medians
from intake_analytics.plans.history.foodlog import archived_entries
from intake_analytics.plans.weekly.report import get_staged_entries
from intake_analytics.schemas import MACRO_COLUMNS
from intake_analytics.sources.scratch import materialize, make_iterative_materializer
from intake_analytics.sources.store import Store
from intake_analytics.sources.tables import read_table

PORTION_ITERATIONS = 10
# Maximum number of foods whose sizes are broadcast; the rest use a shuffle join.
BROADCAST_FOODS = 50_000


def compare_with_catalog(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute usage, mismatches and median portion (in standard portions) per catalogue food."""
    matched = materialize(
        entries.join(catalog, "food_item", "left_semi").select(
            "food_item", "user_id", "macro_mismatch", "calories_from_macros"
        )
    )
    usage_stats = matched.groupBy("food_item").agg(
        count("*").alias("entries"),
        count_distinct("user_id").alias("users"),
        count_if("macro_mismatch").alias("mismatches"),
    )
    medians = exact_medians(
        matched, ["food_item"], "calories_from_macros", "median_energy"
    )
    return (
        catalog.join(usage_stats, "food_item", "left")
        .join(medians, "food_item", "left")
        .select(
            "food_item",
            *(
                zeroifnull(name).alias(name)
                for name in ("entries", "users", "mismatches")
            ),
            percent("mismatches", "entries").alias("mismatch_pct"),
            try_divide("median_energy", finite(macro_energy(*MACRO_COLUMNS))).alias(
                "median_portion"
            ),
        )
    )


def find_typical_calories(entries: DataFrame) -> DataFrame:
    """Compute each food's mean calories after iterative three-sigma clipping."""
    return clip_outliers(entries, "food_item", "calories").withColumnsRenamed(
        {"mean": "typical_calories", "low": "min_kept", "high": "max_kept"}
    )


def fit_portion_factors(
    entries: DataFrame, iterations: int = PORTION_ITERATIONS
) -> DataFrame:
    """Model calories as a user's portion factor times a food's size, fitted by alternating updates.

    Entries are read once and aggregated to one row per user and food. These pairs are partitioned
    by user and the sizes of common foods are broadcast, so each step shuffles one sum per user.
    Only the pairs for rare foods, whose cardinality is unbounded, are also partitioned by food.
    """
    pairs = materialize(
        entries.dropna(subset=["user_id", "food_item"])
        .filter(col("calories") > 0)
        .groupBy("user_id", "food_item")
        .agg(count("*").alias("entries"), F.sum("calories").alias("calories"))
    )

    def fit_scales(key: str, df: DataFrame) -> DataFrame:
        scale = F.sum("calories") / F.sum(col("entries") * col("scale"))
        return df.groupBy(key).agg(
            scale.alias("scale"), F.sum("entries").alias("all_entries")
        )

    def update_scales(key: str, df: DataFrame) -> DataFrame:
        return materialize_step(fit_scales(key, df).select(key, "scale"))

    def join_sizes(sizes: DataFrame) -> DataFrame:
        common_sizes = broadcast(sizes.join(common_foods, "food_item", "left_semi"))
        return by_user.rows.join(common_sizes, "food_item").unionByName(
            by_rare_food(sizes)
        )

    is_common = col("count") * BROADCAST_FOODS > pairs.count()
    common_foods = lookup(
        pairs.groupBy("food_item").count().filter(is_common).select("food_item")
    )
    rare_pairs = pairs.join(common_foods, "food_item", "left_anti")
    materialize_step = make_iterative_materializer(entries.sparkSession)
    with laid_out(pairs, "user_id") as by_user, laid_out(
        rare_pairs, "food_item"
    ) as by_rare_food:
        sizes = update_scales("food_item", pairs.withColumn("scale", lit(1.0)))
        for _ in range(iterations - 1):
            sizes = update_scales(
                "food_item", by_user(update_scales("user_id", join_sizes(sizes)))
            )
        return materialize_step(fit_scales("user_id", join_sizes(sizes))).select(
            "user_id",
            col("all_entries").alias("entries"),
            col("scale").alias("portion_factor"),
        )


def food_logging_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify catalogue foods that are unused, often logged incorrectly or wrongly sized.

    Returns one row per catalogue food, with this week's entry, user and mismatch counts, and the
    median portion as a multiple of the catalogue portion.
    """
    catalog = read_table(spark, sf_dir, "food_catalog")
    return compare_with_catalog(get_staged_entries(spark, sf_dir), catalog)


def typical_food_calories(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Compute a calorie estimate for each logged food name that is robust to data entry errors.

    Returns one row per name, with the mean and range of calories after iterative outlier removal.
    """
    return find_typical_calories(archived_entries(spark, sf_dir, store))


def member_portion_factors(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Estimate each user's relative portion size, controlling for food choice.

    Returns one row per user. A factor of 1.2 means 20% more than is typical for the same foods.
    """
    return fit_portion_factors(archived_entries(spark, sf_dir, store))
