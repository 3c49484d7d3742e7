"""Layered Parquet tables under one root directory: ``<root>/<layer>/<table>``.

Each table supports one writer at a time. Every write can be retried after a failure. Tables are
double-buffered: one of ``copy=0`` and ``copy=1`` is active, and the other receives its replacement.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.types import StructType

from intake_analytics.schemas import STRING, schema
from intake_analytics.sources.filesystem import SharedPath
from intake_analytics.sources.partitions import (
    Partitions,
    build_partition_filter,
    parse_partition_value,
    unsorted_writes,
)
from intake_analytics.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

# Minimum and maximum number of batches to accumulate before compaction.
BATCHES_BEFORE_COMPACTION = (8, 256)
_COMPACTED_PARTITION = "batch=compacted"
# Stored tables are long-lived, so favor compression ratio unless the session sets a codec.
DEFAULT_CODEC = "zstd"


class IncompleteWriteError(RuntimeError):
    """Raised when reading a table or layer whose last write is incomplete."""


@dataclass(frozen=True)
class Table:
    """The location, schema and partitioning of a stored table.

    A table with a ``merge`` function is merge-on-read: updates append new row versions. The
    function resolves them to the current rows, regardless of their order or any duplicates.
    """

    layer: str
    name: str
    schema: StructType
    partition_by: str | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    def current(self, stored_df: DataFrame) -> DataFrame:
        return (
            self.merge(stored_df).select(self.schema.names) if self.merge else stored_df
        )


class Store:
    """Reads and writes declared tables. A layer is created when its first table is written."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty temporary store for the lifetime of the Spark application."""
        return cls(spark, create_scratch_folder(spark, "store"))

    def path(self, table: Table) -> str:
        """Return the directory of the table's active copy."""
        return self._copy_path(table, self._generation(table))

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept alongside the tables it writes."""
        return f"{self.root}/checkpoints/{stream_name}"

    def marker(self, name: str) -> SharedPath:
        """Return the marker file, or directory of markers, where a job records its progress."""
        return SharedPath(self.spark, f"{self.root}/progress/{name}")

    def exists(self, table: Table) -> bool:
        """Return whether the table has ever been replaced or an append to it has started."""
        return SharedPath(self.spark, self.path(table)).exists()

    def read(self, table: Table) -> DataFrame:
        """Read the current rows. Raises if the table is missing or has a pending rewrite."""
        if self._rewrite_marker(table).read_text():
            raise IncompleteWriteError(
                f"A rewrite of {table} was stopped; run its job again"
            )
        return table.current(self._read(table, self.path(table)))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read an incremental table, or return an empty DataFrame if it does not exist yet."""
        return self.read(table) if self.exists(table) else self._empty(table)

    def read_batch(self, table: Table, batch_id: int) -> DataFrame:
        """Read the rows appended under ``batch_id``."""
        return self._read(table, self._batch_path(table, batch_id))

    def read_other_batches(self, table: Table, batch_id: int | None) -> DataFrame:
        """Read all batches except ``batch_id``, so a replayed batch never sees its own output."""
        df = self.spark.read.schema(schema(table.schema, batch=STRING)).parquet(
            self.path(table)
        )
        return df.filter(col("batch") != f"b{batch_id}").select(table.schema.names)

    def appended_partitions(self, table: Table) -> Partitions:
        """Return the partition values written by any append, parsed from directory names."""
        path = self.path(table)
        return {
            parse_partition_value(name)
            for batch in self._batches(path)
            for name in SharedPath(self.spark, f"{path}/{batch}").child_names()
            if name.startswith(f"{table.partition_by}=")
        }

    def replace(self, table: Table, df: DataFrame) -> int:
        """Replace the whole table and return the number of rows written.

        The existing data stays readable until the write completes, and is kept if it fails.
        """
        return self._write_and_switch(table, df, "")

    def append(self, table: Table, df: DataFrame, batch_id: int | None = None) -> int:
        """Append to an append-only table and return the number of rows written.

        Each append gets its own directory: in a shared one, Hadoop's committer would also commit
        files left by a failed append. Reusing a ``batch_id`` overwrites that batch.
        """
        batch_path = self._batch_path(
            table, uuid.uuid4().hex if batch_id is None else batch_id
        )
        return self._write(table, df, batch_path, "static")

    def compact(self, table: Table, next_batch_id: int | None = None) -> None:
        """Compact row versions before an append, once new batches reach the compacted data's size.

        This keeps the cost proportional to the data appended. ``BATCHES_BEFORE_COMPACTION`` bounds
        how many batches accumulate first.
        """
        path, (min_batches, max_batches) = self.path(table), BATCHES_BEFORE_COMPACTION
        if len(batches := self._batches(path)) < min_batches:
            return
        sizes = {
            batch: SharedPath(self.spark, f"{path}/{batch}").size() for batch in batches
        }
        if (
            sizes.pop(_COMPACTED_PARTITION, 0) <= sum(sizes.values())
            or len(batches) >= max_batches
        ):
            merged_df = table.current(self.read_other_batches(table, next_batch_id))
            rebalanced_df = merged_df.hint(
                "rebalance", *filter(None, [table.partition_by])
            )
            self._write_and_switch(table, rebalanced_df, _COMPACTED_PARTITION)

    def replace_partitions(
        self, table: Table, df: DataFrame, values: Collection = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``values``.

        ``df`` must not be derived from those partitions; use ``rewrite_partitions`` for that.
        """
        column = table.partition_by
        path = self.path(table)
        observation = Observation()
        df = df.observe(
            observation, collect_set(col(column).cast("string")).alias("values")
        )
        self._write(table, df, path, "dynamic")
        for value in {str(value) for value in values} - set(observation.get["values"]):
            self._write_no_rows(f"{path}/{column}={value}")

    def rewrite_partitions(
        self,
        table: Table,
        values: Collection,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions in ``values`` by applying ``transform`` to their rows.

        Parquet overwrites are not atomic, so the new rows are written to a staging directory first.
        Once they are staged, ``recover`` can complete a rewrite interrupted at any point.
        """
        self.recover(table)
        df = transform(
            self.read(table).filter(build_partition_filter(table.partition_by, values))
        )
        self._write(table, df, self._draft_path(table), "static")
        self._rewrite_marker(table).write_text(
            json.dumps([str(value) for value in values])
        )
        self.recover(table)

    def recover(self, table: Table) -> None:
        """Complete the table's pending rewrite, if any, and clear its staging directory."""
        marker = self._rewrite_marker(table)
        staging_path = self._draft_path(table)
        if pending := marker.read_text():
            self.replace_partitions(
                table, self._read(table, staging_path), json.loads(pending)
            )
            marker.write_text("")
        if set(SharedPath(self.spark, staging_path).child_names()) - {"_SUCCESS"}:
            self._write_no_rows(staging_path)

    def _write_and_switch(self, table: Table, df: DataFrame, subdir: str) -> int:
        old_gen = self._generation(table)
        row_count = self._write(
            table, df, f"{self._copy_path(table, old_gen + 1)}/{subdir}", "static"
        )
        self._copy_marker(table, old_gen + 1).write_text(str(old_gen + 1))
        if SharedPath(self.spark, self._copy_path(table, old_gen)).exists():
            self._write_no_rows(self._copy_path(table, old_gen))
        return row_count

    def _generation(self, table: Table) -> int:
        """Return the table's replacement count. One marker per copy makes a torn write harmless."""
        return max(
            int(self._copy_marker(table, copy).read_text() or 0) for copy in (0, 1)
        )

    def _copy_marker(self, table: Table, generation: int) -> SharedPath:
        return self.marker(f"copies/{table}/{generation % 2}")

    def _copy_path(self, table: Table, generation: int) -> str:
        return f"{self.root}/{table.layer}/{table.name}/copy={generation % 2}"

    def _batch_path(self, table: Table, batch_id: int | str) -> str:
        # The "b" prefix stops partition type inference from treating some IDs as numbers.
        return f"{self.path(table)}/batch=b{batch_id}"

    def _batches(self, path: str) -> list[str]:
        names = SharedPath(self.spark, path).child_names()
        return [name for name in names if name.startswith("batch=")]

    def _draft_path(self, table: Table) -> str:
        return f"{self.root}/drafts/{table}"

    def _rewrite_marker(self, table: Table) -> SharedPath:
        return self.marker(f"rewrites/{table}")

    def _read(self, table: Table, path: str) -> DataFrame:
        return (
            self.spark.read.schema(table.schema)
            .parquet(path)
            .select(table.schema.names)
        )

    def _empty(self, table: Table) -> DataFrame:
        columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in table.schema
        ]
        return self.spark.range(1).select(columns).limit(0)

    def _write_no_rows(self, path: str) -> None:
        # Partition the write: an empty unpartitioned write still produces a schema-only file.
        writer = (
            self.spark.range(0).withColumn("part", lit(0)).write.partitionBy("part")
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite"
        )

    def _write(
        self, table: Table, df: DataFrame, path: str, overwrite_mode: str
    ) -> int:
        observation = Observation()
        df = df.select(table.schema.names).to(table.schema)
        writer = df.observe(observation, count("*").alias("rows")).write
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", DEFAULT_CODEC
        )
        with unsorted_writes(df.sparkSession) if table.partition_by else nullcontext():
            writer.option("partitionOverwriteMode", overwrite_mode).parquet(
                path,
                mode="overwrite",
                partitionBy=table.partition_by,
                compression=codec,
            )
        logger.info("%s: %d rows written", table, observation.get["rows"])
        return observation.get["rows"]
