"""Seeded generators for synthetic members and weekly food logs of any size, free of real data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_sub,
    explode,
    get,
    lit,
    posexplode,
    row_number,
    sequence,
    spark_partition_id,
)

from intake_analytics.functions.draws import DEFAULT_SEED, KeyedRandom
from intake_analytics.functions.numeric import round_half_even
from intake_analytics.functions.nutrition import calories_from_macros
from intake_analytics.functions.text import log_id, padded_id
from intake_analytics.operators.joins import lookup
from intake_analytics.operators.numbering import add_row_numbers_by_run, sort_with_salt
from intake_analytics.plans.weekly.serving import FOODLOG_EXPORT
from intake_analytics.schemas import (
    FOODLOG_SCHEMA,
    MACRO_COLUMNS,
    MEAL_TYPES,
    MEMBERS_SCHEMA,
)
from intake_analytics.sources.csv_export import CsvExport
from intake_analytics.sources.scratch import create_scratch_folder
from intake_analytics.sources.tables import read_table

MEMBERS_EXPORT = CsvExport("members", MEMBERS_SCHEMA)
DEFAULT_WEEK = date(2024, 1, 1)

# Synthetic member distributions: inclusive ranges and category probabilities.
AGE_YEARS = (18, 64)
WEIGHT_KG = (55, 110)
HEIGHT_CM = (155, 194)
DAYS_SINCE_JOINING = (30, 540)
GENDER_SHARES = {"male": 0.5, "female": 0.5}
GOAL_SHARES = {"weight_loss": 0.5, "muscle_gain": 0.3, "maintenance": 0.2}
ACTIVITY_SHARES = {"sedentary": 0.2, "light": 0.3, "moderate": 0.3, "active": 0.2}

# Synthetic meal settings: start times, daily snack probability and portion scale range.
MEAL_HOURS = {"breakfast": 8, "lunch": 13, "dinner": 19, "snack": 16}
MEAL_MINUTES = (0, 45)
SNACK_PROBABILITY = 0.4
PORTION_RANGE = (0.88, 1.12)

_MEMBERS_PER_TASK = 200_000


def generate_members(
    spark: SparkSession,
    size: int,
    seed: int = DEFAULT_SEED,
    week_start: date = DEFAULT_WEEK,
) -> DataFrame:
    """Generate ``size`` fully populated member profiles with join dates before ``week_start``."""
    rng = KeyedRandom(seed, ["id"])
    tenure_days = rng.integer("tenure", *DAYS_SINCE_JOINING).cast("int")
    return spark.range(1, size + 1).select(
        padded_id("U", "id", digits=6).alias("user_id"),
        rng.integer("age", *AGE_YEARS).alias("age"),
        rng.choice("gender", GENDER_SHARES).alias("gender"),
        round_half_even(rng.uniform("weight", *WEIGHT_KG)).alias("weight_kg"),
        rng.integer("height", *HEIGHT_CM).cast("double").alias("height_cm"),
        rng.choice("goal", GOAL_SHARES).alias("goal"),
        rng.choice("activity", ACTIVITY_SHARES).alias("activity_level"),
        date_sub(lit(week_start), tenure_days).cast("string").alias("join_date"),
    )


def generate_foodlog(
    members: DataFrame,
    catalog: DataFrame,
    seed: int = DEFAULT_SEED,
    week_start: date = DEFAULT_WEEK,
) -> DataFrame:
    """Generate a defect-free weekly log with three meals and an optional snack per member per day.

    Each meal is one food sampled from the catalog items of that meal type. Log IDs are sequential,
    ordered by day, user and meal.
    """
    eligible_foods = catalog.filter(col("meal_type").isin(*MEAL_TYPES))
    food_counts = dict(eligible_foods.groupBy("meal_type").count().collect())
    food_count = get(lit([food_counts.get(meal, 0) for meal in MEAL_TYPES]), "meal_no")
    meal_type_window = Window.partitionBy("meal_type").orderBy("food_item")
    food_lookup = lookup(
        eligible_foods.withColumn("pick", row_number().over(meal_type_window))
    )

    rng = KeyedRandom(seed, ["day", "user_id", "meal_no"])
    include_meal = (col("meal_type") != "snack") | (
        rng.uniform("snack") < SNACK_PROBABILITY
    )
    users = members.select("user_id").dropna().distinct()
    user_days = users.withColumn("day", explode(sequence(lit(0), lit(6))))
    # Sort only the user-days, since exploding them into meals preserves the order. Set the
    # partition count explicitly: the rows are so small that Spark would put too many in one task.
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, members.count() // _MEMBERS_PER_TASK)
    meals = (
        sort_with_salt(user_days, ["day", "user_id"], num_partitions)
        .select("*", posexplode(lit(list(MEAL_TYPES))).alias("meal_no", "meal_type"))
        .filter(include_meal & (food_count > 0))
    )
    portion = rng.uniform("portion", *PORTION_RANGE)
    timestamp = concat(
        date_add(lit(week_start), "day").cast("string"),
        get(lit([f" {MEAL_HOURS[meal]:02}" for meal in MEAL_TYPES]), "meal_no"),
        padded_id(":", rng.integer("minute", *MEAL_MINUTES), digits=2),
        lit(":00"),
    )
    return (
        add_row_numbers_by_run(meals, spark_partition_id(), "number")
        .withColumn("pick", rng.integer("food", 1, food_count))
        .join(food_lookup, ["meal_type", "pick"])
        .withColumns(
            {name: round_half_even(col(name) * portion) for name in MACRO_COLUMNS}
        )
        .withColumn("calories", calories_from_macros(*MACRO_COLUMNS))
        .withColumns({"log_id": log_id("number"), "timestamp": timestamp})
        .select(FOODLOG_SCHEMA.names)
    )


def synthetic_members(
    spark: SparkSession,
    sf_dir: str,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
    week_start: date = DEFAULT_WEEK,
    folder: str | None = None,
) -> DataFrame:
    """Generate a synthetic member list for load tests, write it as CSV and return it.

    ``size`` defaults to the row count of the real member list; no other real data is used.
    """
    size = read_table(spark, sf_dir, "members").count() if size is None else size
    folder = folder or create_scratch_folder(spark, "stand-ins")
    MEMBERS_EXPORT.write(generate_members(spark, size, seed, week_start), folder)
    return MEMBERS_EXPORT.read(spark, folder)


def synthetic_foodlog(
    spark: SparkSession,
    sf_dir: str,
    seed: int = DEFAULT_SEED,
    week_start: date = DEFAULT_WEEK,
    folder: str | None = None,
) -> DataFrame:
    """Generate a week of catalog meals for every member, write it as CSV and return it.

    The log has no defects; use the ``inject`` jobs to add them.
    """
    members, catalog = (
        read_table(spark, sf_dir, name) for name in ("members", "food_catalog")
    )
    foodlog = generate_foodlog(members, catalog, seed, week_start)
    FOODLOG_EXPORT.write(foodlog, folder or create_scratch_folder(spark, "stand-ins"))
    return foodlog
