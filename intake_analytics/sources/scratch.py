"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing an intermediate result truncates its lineage in a way that survives executor loss,
and gives the optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from intake_analytics.sources.filesystem import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_mode(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="intake-analytics-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory, deleted with the active ``scratch_scope`` or else at shutdown."""
    return _create_folder(spark, prefix).location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that streams do not accumulate them."""
    scope_dir = OwnedFolder(spark, get_scratch_root(spark), "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def materialize(
    df: DataFrame, output_dir: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to an empty ``output_dir`` or a new scratch directory, and read it back."""
    spark = df.sparkSession
    output_dir = output_dir or create_scratch_folder(spark, "rows")
    df.write.parquet(output_dir, mode="append", partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(output_dir)


def make_iterative_materializer(
    spark: SparkSession,
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` for loops that deletes each result once the next is written."""
    step_dirs: list[OwnedFolder] = []

    def materialize_step(df: DataFrame) -> DataFrame:
        step_dirs.append(_create_folder(spark, "step"))
        materialized_df = materialize(df, step_dirs[-1].location)
        if len(step_dirs) > 1:
            step_dirs.pop(0).remove()
        return materialized_df

    return materialize_step


def _create_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    if scope_dir := _scope.get():
        return OwnedFolder(spark, scope_dir.location, prefix)
    scratch_dir = OwnedFolder(spark, get_scratch_root(spark), prefix)
    scratch_dir.remove_on_exit()
    return scratch_dir
