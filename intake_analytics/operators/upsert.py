"""Incremental upserts whose cost scales with the changes rather than the table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from intake_analytics.functions.columns import with_pushdown_barrier, move_to_front
from intake_analytics.operators.joins import join_null_safe, lookup
from intake_analytics.sources.partitions import (
    build_partition_filter,
    get_partition_values,
)
from intake_analytics.sources.store import Store, Table


def upsert(store: Store, table: Table, updates_df: DataFrame) -> int:
    """Append row versions to a merge-on-read table and return the number of rows written."""
    store.compact(table)
    return store.append(table, updates_df)


def read_affected_rows(
    store: Store,
    table: Table,
    changes_df: DataFrame,
    keys: Sequence[str],
    batch_id: int | None,
) -> DataFrame:
    """Read the current rows that match ``changes_df`` on ``keys``, excluding batch ``batch_id``.

    ``changes_df`` must include the table's partition column. Only changes to existing partitions are
    considered, usually a few late-arriving rows. Other partitions are pruned, and if the changed
    keys are small enough to broadcast, non-matching rows are filtered out at the scan.
    """
    if not store.exists(table):
        return store.read_or_empty(table)
    partition_col = table.partition_by
    changed_keys_df = lookup(
        changes_df.select(move_to_front([partition_col], keys))
        .withColumn(partition_col, with_pushdown_barrier(partition_col))
        .filter(build_partition_filter(partition_col, store.appended_partitions(table)))
        .distinct()
    )
    existing_df = store.read_other_batches(table, batch_id)
    pruned_df = existing_df.filter(
        build_partition_filter(
            partition_col, get_partition_values(changed_keys_df, partition_col)
        )
    )
    return table.current(
        join_null_safe(pruned_df, changed_keys_df.select(*keys), keys, "left_semi")
    )
