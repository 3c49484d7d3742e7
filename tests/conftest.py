"""Shared fixtures for the Spark session and source table directories."""

import os
import shutil
import subprocess
from collections.abc import Callable
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from intake_analytics.session import build_session
from intake_analytics.sources.store import Store
from tests.awkward import generate_edge_case_tables, write_tables

SPARK_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    # Tests run many short queries, which the JVM's optimizing JIT compiler only slows down.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
    "spark.sql.shuffle.partitions": "8",
    # Use a time zone with DST; results must not depend on it.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.ui.showConsoleProgress": "false",
}


def build_driver_jar() -> dict[str, str]:
    """If javac exists, build a JDBC driver JAR in the working directory and return its Spark config."""
    if not shutil.which("javac"):
        return {}
    source = Path(__file__).with_name("ForwardingDriver.java")
    subprocess.run(["javac", "--release", "17", "-d", "classes", source], check=True)
    subprocess.run(["jar", "cf", "driver.jar", "-C", "classes", "."], check=True)
    return {"spark.jars": os.path.abspath("driver.jar")}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Start a local session in an empty directory so tasks cannot import from the checkout."""
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session(SPARK_SETTINGS | build_driver_jar())
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset of about 400 members."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a realistic dataset with enough members for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Return the path to realistic data with many nulls and duplicate rows and keys; skip if absent."""
    data_dir = Path(os.environ["TEST_DATA_DIR"], "odd")
    return str(data_dir) if data_dir.exists() else pytest.skip(f"{data_dir} is absent")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def source_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows as source tables to a new directory and returns its path."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
