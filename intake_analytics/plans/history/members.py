"""Member profile history: current profiles and point-in-time calorie targets."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, isnotnull, lit, when

from intake_analytics.functions.compliance import calorie_delta
from intake_analytics.functions.numeric import round_half_even
from intake_analytics.operators.dedup import keep_latest, deduplicate
from intake_analytics.operators.imputation import GroupMeans
from intake_analytics.operators.joins import join_as_of
from intake_analytics.operators.sequences import with_next_timestamp
from intake_analytics.operators.upsert import upsert
from intake_analytics.plans.history.foodlog import archived_daily_totals
from intake_analytics.plans.weekly.cleaning import profile_target
from intake_analytics.schemas import (
    DOUBLE,
    LONG,
    MEMBER_UPDATES_SCHEMA,
    MEMBERS_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from intake_analytics.sources.store import Store, Table
from intake_analytics.sources.tables import read_table

# Changes are applied in this order, regardless of arrival order.
CHANGE_ORDER = ("changed_at", "update_id")
latest_changes = partial(keep_latest, keys=["user_id"], version=CHANGE_ORDER)

# A closure is kept as a tombstone, so a late-arriving older change cannot undo it.
PROFILES = Table("history", "profiles", MEMBER_UPDATES_SCHEMA, merge=latest_changes)

TARGET_HISTORY = Table(
    "history",
    "targets",
    schema(
        user_id=STRING,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        goal=STRING,
        activity_level=STRING,
        weight_kg=DOUBLE,
        daily_calorie_target=LONG,
    ),
)


def is_closure() -> Column:
    """Check whether a member update closes the account."""
    return col("change_type").eqNullSafe("close")


def initial_profiles(members: DataFrame) -> DataFrame:
    """Return one row per member in the update schema, ordered before all real updates.

    Duplicate users are resolved by keeping the row with the latest ``join_date``.
    """
    valid_members = members.select(MEMBERS_SCHEMA.names).filter(isnotnull("user_id"))
    deduplicated = deduplicate(valid_members, ["user_id", "join_date"])
    return keep_latest(deduplicated, ["user_id"], ["join_date"]).to(
        MEMBER_UPDATES_SCHEMA
    )


def apply_updates(store: Store, updates: DataFrame) -> None:
    """Upsert profile changes, including closures. Stale and duplicate changes have no effect."""
    upsert(store, PROFILES, updates)


def read_profiles(store: Store) -> DataFrame:
    """Read the current profile of each open account, with the ID and time of its last update."""
    return (
        store.read_or_empty(PROFILES)
        .filter(~is_closure())
        .select(
            *MEMBERS_SCHEMA.names,
            col("update_id").alias("last_update_id"),
            col("changed_at").alias("last_changed_at"),
        )
    )


def mean_heights(members: DataFrame) -> GroupMeans:
    """Compute the mean height per gender, used for imputation in ``with_targets``."""
    return GroupMeans.of(members, "height_cm", by="gender")


def with_targets(profiles: DataFrame, heights: GroupMeans) -> DataFrame:
    """Add ``daily_calorie_target`` to raw profiles, imputing heights from ``mean_heights``."""
    return (
        heights.fill(profiles)
        .withColumn("height_cm", round_half_even("height_cm"))
        .withColumn("daily_calorie_target", profile_target())
    )


def build_target_history(members: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each user's goal and target.

    ``valid_from`` is null for initial versions from ``members``, and ``valid_to`` is null for
    current versions. A closure ends a version without starting a new one.
    """
    changes = keep_latest(updates, ["user_id", "changed_at"], ["update_id"])
    timeline = initial_profiles(members).unionByName(changes)
    versions = with_next_timestamp(
        timeline, "user_id", "changed_at", "valid_to"
    ).filter(~is_closure())
    return (
        with_targets(versions, mean_heights(members))
        .withColumnRenamed("changed_at", "valid_from")
        .select(TARGET_HISTORY.schema.names)
    )


def compare_days_to_targets(daily_totals: DataFrame, versions: DataFrame) -> DataFrame:
    """Compare each user's daily calories with the target in effect at the start of that day."""
    # Drop versions that span no midnight, leaving at most one version per user and date.
    intervals = versions.select(
        "user_id",
        _next_midnight("valid_from").alias("first_day"),
        _next_midnight("valid_to").alias("end_day"),
        "goal",
        "daily_calorie_target",
        lit(True).alias("listed"),
    ).filter(coalesce(col("first_day") < col("end_day"), lit(True)))
    is_effective = isnotnull("listed") & coalesce(
        col("date") < col("end_day"), lit(True)
    )
    target = when(is_effective, col("daily_calorie_target"))
    daily_totals = daily_totals.select("user_id", "date", "daily_calories")
    return join_as_of(
        daily_totals, intervals, "user_id", day="date", since="first_day"
    ).select(
        *daily_totals.columns,
        is_effective.alias("has_profile"),
        when(is_effective, col("goal")).alias("goal"),
        target.alias("daily_calorie_target"),
        calorie_delta("daily_calories", target).alias("calorie_delta"),
    )


def member_profile_upsert(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Store the member list, apply all member updates to it and return the open accounts.

    Returns the latest profile per user. Changes may be duplicated or arrive out of order.
    """
    store = store or Store.scratch(spark)
    apply_updates(store, initial_profiles(read_table(spark, sf_dir, "members")))
    apply_updates(store, read_table(spark, sf_dir, "member_updates"))
    return read_profiles(store)


def member_target_history(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Store each member's goals and targets as a Type 2 slowly changing dimension.

    Returns one row per version, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    A null bound is open-ended.
    """
    store = store or Store.scratch(spark)
    store.replace(TARGET_HISTORY, _load_target_history(spark, sf_dir))
    return store.read(TARGET_HISTORY)


def daily_intake_vs_target_in_force(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Compare each logged day's intake with the member's target as of the start of that day.

    Returns one row per user and date. Later goal or weight changes do not affect earlier days.
    ``has_profile`` is false before registration and while the account is closed.
    """
    return compare_days_to_targets(
        archived_daily_totals(spark, sf_dir, store), _load_target_history(spark, sf_dir)
    )


def _load_target_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    members = read_table(spark, sf_dir, "members")
    return build_target_history(members, read_table(spark, sf_dir, "member_updates"))


def _next_midnight(timestamp_col: str) -> Column:
    """Return the date of the first midnight at or after the timestamp."""
    day = col(timestamp_col).cast("date")
    return date_add(day, (col(timestamp_col) > day.cast("timestamp_ntz")).cast("int"))
