"""Generate a complete synthetic delivery with injected defects as input for the weekly pipeline."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from intake_analytics.concurrency import run_concurrently
from intake_analytics.functions.draws import DEFAULT_SEED
from intake_analytics.plans.quality.profiles import describe_raw_layer
from intake_analytics.plans.synthetic import defects, stand_ins
from intake_analytics.plans.weekly.serving import FOODLOG_EXPORT, export_foodlog
from intake_analytics.schemas import FOODLOG_SCHEMA, PROFILE_COLUMNS
from intake_analytics.sources.scratch import materialize, create_scratch_folder
from intake_analytics.sources.tables import read_table

logger = logging.getLogger(__name__)

# Synthetic foods used when no catalog is available: name, meal, grams of protein, carbs and fat.
SAMPLE_FOODS = (
    ("Overnight oats with pear", "breakfast", 18.0, 80.0, 13.0),
    ("Spinach omelette on rye", "breakfast", 31.0, 40.0, 29.0),
    ("Skyr with muesli", "breakfast", 34.0, 84.0, 14.0),
    ("Falafel plate", "lunch", 24.0, 86.0, 27.0),
    ("Ramen with egg", "lunch", 33.0, 88.0, 19.0),
    ("Mackerel and potato salad", "lunch", 39.0, 47.0, 33.0),
    ("Mushroom risotto", "dinner", 20.0, 99.0, 23.0),
    ("Pork loin with beans", "dinner", 61.0, 49.0, 31.0),
    ("Tofu noodles", "dinner", 35.0, 83.0, 24.0),
    ("Clementines", "snack", 2.0, 29.0, 1.0),
    ("Cheese and crackers", "snack", 13.0, 21.0, 18.0),
    ("Roasted chickpeas", "snack", 12.0, 37.0, 8.0),
)


def sample_catalog(spark: SparkSession) -> DataFrame:
    """Return ``SAMPLE_FOODS`` as a catalog DataFrame for ``generate_foodlog``."""
    schema = "food_item string, meal_type string, protein_g double, carbs_g double, fat_g double"
    return spark.createDataFrame(SAMPLE_FOODS, schema)


def write_deliveries(
    catalog: DataFrame,
    folder: str,
    size: int,
    seed: int = DEFAULT_SEED,
    week_start: date = stand_ins.DEFAULT_WEEK,
) -> tuple[str, str]:
    """Write ``size`` members and their weekly log as CSV under ``folder`` and return both paths."""
    spark = catalog.sparkSession
    members = stand_ins.generate_members(spark, size, seed, week_start)

    def write_members() -> None:
        members_with_nulls = defects.blank_profiles(members, seed=seed).withColumns(
            {
                "height_cm": col("new_height_cm"),
                "activity_level": col("new_activity_level"),
            }
        )
        stand_ins.MEMBERS_EXPORT.write(members_with_nulls, folder, ["user_id"])

    def write_foodlog() -> None:
        clean_log = stand_ins.generate_foodlog(members, catalog, seed, week_start)
        noisy_log = defects.distort_calories(clean_log, seed=seed)
        foodlog = noisy_log.withColumn("calories", col("noisy_calories")).select(
            FOODLOG_SCHEMA.names
        )
        export_foodlog(defects.resubmit(materialize(foodlog), seed=seed), folder)

    run_concurrently(spark, write_members, write_foodlog)
    return stand_ins.MEMBERS_EXPORT.path(folder), FOODLOG_EXPORT.path(folder)


def synthetic_delivery(
    spark: SparkSession,
    sf_dir: str,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
    week_start: date = stand_ins.DEFAULT_WEEK,
    folder: str | None = None,
) -> DataFrame:
    """Write a synthetic CSV delivery using the real food catalog and the default defect rates.

    ``size`` defaults to the real member count. Overwrites any existing delivery in ``folder`` and
    logs summary statistics for checking how realistic the data is. Returns the food log as read
    back from CSV, joined to the member profiles.
    """
    size = read_table(spark, sf_dir, "members").count() if size is None else size
    folder = folder or create_scratch_folder(spark, "delivery")
    write_deliveries(
        read_table(spark, sf_dir, "food_catalog"), folder, size, seed, week_start
    )
    members, foodlog = (
        export.read(spark, folder)
        for export in (stand_ins.MEMBERS_EXPORT, FOODLOG_EXPORT)
    )
    logger.info(
        "Delivery in %s: %s",
        folder,
        describe_raw_layer(members, foodlog).first().asDict(),
    )
    return foodlog.join(members, "user_id").select(
        *FOODLOG_SCHEMA.names, *PROFILE_COLUMNS
    )
