"""Fuzzy matching and clustering of free-text food names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    percentile_approx,
    struct,
)

from intake_analytics.functions.text import plain_name
from intake_analytics.operators.components import connected_components
from intake_analytics.operators.dedup import deduplicate
from intake_analytics.operators.edit_distance import (
    single_edit_links,
    edit_distance_join,
)
from intake_analytics.operators.joins import lookup, splittable
from intake_analytics.plans.history.foodlog import archived_entries, merge_entries
from intake_analytics.schemas import NUTRIENT_COLUMNS, MEAL_TYPES
from intake_analytics.sources.scratch import materialize
from intake_analytics.sources.store import Store
from intake_analytics.sources.tables import read_table

MAX_TYPOS = 2
MIN_USERS = 10


def match_names(
    submissions: DataFrame, catalog: DataFrame, max_edits: int = MAX_TYPOS
) -> DataFrame:
    """Match each logged name to the closest catalogue name within ``max_edits`` edits, if any.

    Case, whitespace and Unicode composition are normalized first. Ties resolve to the
    lexicographically smallest name.
    """
    name_counts = materialize(_count_names(submissions))
    catalog_names = catalog.select(
        col("food_item").alias("catalog_item"),
        plain_name("food_item").alias("plain_item"),
    )
    unique_names = name_counts.select("plain_name").distinct()
    matches = edit_distance_join(
        unique_names, "plain_name", catalog_names, "plain_item", max_edits
    )
    nearest = deduplicate(
        matches.select("plain_name", "distance", "catalog_item"), ["plain_name"]
    )
    return name_counts.join(splittable(nearest), "plain_name", "left").select(
        "food_item", "row_count", "catalog_item", "distance"
    )


def cluster_names(submissions: DataFrame) -> DataFrame:
    """Cluster normalized names into connected components, linking names one edit apart.

    Each cluster is labelled with its most frequent name.
    """
    names = materialize(
        _count_names(submissions)
        .groupBy("plain_name")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn("node", monotonically_increasing_id())
    ).filter(col("plain_name") != "")
    components = connected_components(single_edit_links(names, "node", "plain_name"))
    grouped = names.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    clusters = grouped.groupBy("root").agg(
        min_by("plain_name", struct(-col("row_count"), "plain_name")).alias(
            "cluster_name"
        ),
        count("*").alias("cluster_size"),
    )
    return grouped.join(lookup(clusters), "root").select(
        "plain_name", "row_count", "cluster_name", "cluster_size"
    )


def find_catalog_candidates(
    uploads: DataFrame,
    catalog: DataFrame,
    min_users: int = MIN_USERS,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Find normalized names with no catalogue match that at least ``min_users`` users logged.

    Each is returned as a draft catalogue row with its most frequent meal type and median nutrient
    values. If the uploads' merged ``entries`` are not provided, only the entries with unmatched
    names are merged here.
    """
    unmatched = match_names(uploads, catalog).filter(isnull("catalog_item"))
    name_lookup = lookup(
        unmatched.select("food_item", plain_name("food_item").alias("plain_name"))
    )
    if entries is None:
        entries = merge_entries(uploads.join(name_lookup, "food_item", "left_semi"))
    candidates = materialize(
        entries.join(name_lookup, "food_item").filter(col("plain_name") != "")
    )

    meal_counts = array(*(count_if(col("meal_type") == meal) for meal in MEAL_TYPES))
    top_meal_pos = array_position(meal_counts, nullifzero(array_max(meal_counts))).cast(
        "int"
    )
    drafts = candidates.groupBy("plain_name").agg(
        count("*").alias("entries"),
        element_at(lit(list(MEAL_TYPES)), top_meal_pos).alias("meal_type"),
        *(percentile_approx(name, 0.5).alias(name) for name in NUTRIENT_COLUMNS),
    )
    user_counts = candidates.groupBy("plain_name").agg(
        count_distinct("user_id").alias("users")
    )
    return user_counts.filter(col("users") >= min_users).join(drafts, "plain_name")


def food_name_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a lookup from raw food names to catalogue foods within an edit distance of two.

    Returns one row per distinct raw name. The match and its distance are null for unmatched names.
    """
    uploads = read_table(spark, sf_dir, "foodlog_uploads")
    return match_names(uploads, read_table(spark, sf_dir, "food_catalog"))


def food_name_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the spelling variants of each food name without using the catalogue.

    Returns one row per normalized name, with its cluster's most frequent spelling and size.
    """
    return cluster_names(read_table(spark, sf_dir, "foodlog_uploads"))


def catalog_candidates(
    spark: SparkSession,
    sf_dir: str,
    min_users: int = MIN_USERS,
    store: Store | None = None,
) -> DataFrame:
    """Suggest catalogue additions from foods that many members enter as free text.

    Returns one row per normalized name, with user and entry counts and draft catalogue values.
    """
    uploads = read_table(spark, sf_dir, "foodlog_uploads")
    entries = archived_entries(spark, sf_dir, store) if store else None
    return find_catalog_candidates(
        uploads, read_table(spark, sf_dir, "food_catalog"), min_users, entries
    )


def _count_names(submissions: DataFrame) -> DataFrame:
    return (
        submissions.filter(isnotnull("food_item"))
        .groupBy("food_item")
        .agg(count("*").alias("row_count"))
        .withColumn("plain_name", plain_name("food_item"))
    )
