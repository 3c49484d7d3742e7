"""Comparison of a new delivery with the current data before that data is replaced."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from intake_analytics.concurrency import run_concurrently
from intake_analytics.plans.quality.profiles import describe_raw_layer
from intake_analytics.plans.weekly.ingestion import ingest
from intake_analytics.plans.weekly.tables import FOODLOG_FEED, MEMBER_FEED
from intake_analytics.sources.store import Store

INCOMING_MEMBERS, INCOMING_FOODLOG = (
    replace(
        feed, name=f"incoming_{feed.name}", table=replace(feed.table, layer="incoming")
    )
    for feed in (MEMBER_FEED, FOODLOG_FEED)
)


def compare_delivery(
    store: Store,
    members: DataFrame,
    submissions: DataFrame,
    members_path: str,
    foodlog_path: str,
) -> DataFrame:
    """Run ``describe_raw_layer`` on the ``current`` raw data and the two ``delivered`` folders.

    The delivery is ingested into the store's ``incoming`` layer, leaving the raw layer unchanged.
    """
    run_concurrently(
        store.spark,
        lambda: ingest(store, INCOMING_MEMBERS, members_path),
        lambda: ingest(store, INCOMING_FOODLOG, foodlog_path),
    )
    incoming = [store.read(feed.table) for feed in (INCOMING_MEMBERS, INCOMING_FOODLOG)]
    current, delivered = (
        describe_raw_layer(*raw_tables).select(lit(source).alias("source"), "*")
        for source, raw_tables in (
            ("current", [members, submissions]),
            ("delivered", incoming),
        )
    )
    return current.union(delivered)
