"""Corpus table readers and storage settings for corpus-sized intermediate tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOW_DISK_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


@contextmanager
def frugal_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd Parquet compression and eager shuffle cleanup to reduce disk usage.

    Spark otherwise retains shuffle files until garbage collection, even though they are never read
    again. The original session settings are restored on exit.
    """
    original_settings = {key: spark.conf.get(key) for key in _LOW_DISK_SETTINGS}
    try:
        for key, value in _LOW_DISK_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
