"""Each member's current calorie target, recomputed whenever their profile changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from intake_analytics.operators.upsert import upsert
from intake_analytics.plans.history.members import (
    is_closure,
    latest_changes,
    mean_heights,
    with_targets,
)
from intake_analytics.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, schema
from intake_analytics.sources.store import Store, Table
from intake_analytics.sources.tables import read_table, stream_table
from intake_analytics.streaming.runner import run_stream

CURRENT_TARGETS = Table(
    "live",
    "current_targets",
    schema(
        user_id=STRING,
        update_id=LONG,
        changed_at=TIMESTAMP,
        is_open=BOOLEAN,
        goal=STRING,
        daily_calorie_target=LONG,
    ),
    merge=latest_changes,
)


def upsert_current_targets(
    store: Store, members: DataFrame, updates: DataFrame, every: str | None = None
) -> None:
    """Upsert targets from a stream of updates; an older update never overwrites a newer one.

    Missing heights are imputed with the mean per gender from the raw ``members``. Closed accounts
    get a null target.
    """
    heights = mean_heights(members)
    status_cols = {
        "is_open": ~is_closure(),
        "daily_calorie_target": when(~is_closure(), col("daily_calorie_target")),
    }

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert(
            store,
            CURRENT_TARGETS,
            with_targets(batch_df, heights).withColumns(status_cols),
        )

    run_stream(updates, store, CURRENT_TARGETS.name, process_batch, every=every)


def stream_current_targets(
    spark: SparkSession,
    sf_dir: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream member updates and maintain a stored table of each user's current target.

    Returns that table, with one row per updated user. Closed accounts are kept with a null target.
    """
    store = store or Store.scratch(spark)
    updates = stream_table(spark, sf_dir, "member_updates")
    upsert_current_targets(store, read_table(spark, sf_dir, "members"), updates, every)
    return store.read_or_empty(CURRENT_TARGETS)
