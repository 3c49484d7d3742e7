"""Readers for the source tables, each a Parquet file or directory named ``<table>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from intake_analytics import schemas
from intake_analytics.sources.filesystem import SharedPath

SOURCE_SCHEMAS = {
    "members": schemas.MEMBERS_SCHEMA,
    "member_updates": schemas.MEMBER_UPDATES_SCHEMA,
    "member_csv": schemas.CSV_LINES_SCHEMA,
    "foodlog_week": schemas.FOODLOG_SCHEMA,
    "foodlog_uploads": schemas.FOODLOG_UPLOADS_SCHEMA,
    "foodlog_csv": schemas.CSV_LINES_SCHEMA,
    "food_catalog": schemas.FOOD_CATALOG_SCHEMA,
}

# Cap the micro-batch size when processing a backlog, so a failure costs at most one batch of work.
MAX_BATCH_BYTES = 2**40


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
        f"{source_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a source table as a stream with its declared schema."""
    return stream_parquet(
        spark, f"{source_dir}/{name}.parquet", SOURCE_SCHEMAS[name], batch_bytes
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream.

    ``batch_bytes`` caps the input size of a micro-batch. Without a limit, a batch reads all
    available files, which keeps the files of one upload together.
    """
    if SharedPath(spark, path).is_file():
        # The file source only accepts directories and globs, so pass a single file as a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)
