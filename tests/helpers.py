"""Test helpers for building synthetic rows and files and injecting failures."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from intake_analytics.sources.store import Store, Table


def create_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def member(user_id: str | None, **changes: object) -> tuple:
    """Build a member row. The default profile has a daily target of 2873 kcal."""
    profile = {
        "age": 30,
        "gender": "male",
        "weight_kg": 80.0,
        "height_cm": 180.0,
        "goal": "maintenance",
        "activity_level": "moderate",
        "join_date": "2023-06-01",
    }
    return (user_id, *(profile | changes).values())


def make_submission(
    log_id: str | None,
    user_id: str | None,
    timestamp: str | None,
    food_item: str | None = "soup",
    calories: float = 400.0,
) -> tuple:
    """Build a food log row whose macronutrients are consistent with its calories."""
    return (
        log_id,
        user_id,
        timestamp,
        "lunch",
        food_item,
        calories,
        0.0,
        calories / 4,
        0.0,
    )


def write_lines(path: Path, *lines: str, line_end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path)


def run_concurrently[Job](
    check: Callable[[Job], object], jobs: Iterable[Job]
) -> dict[Job, Future]:
    """Check jobs in parallel and return their futures; on small tables each uses about one core."""
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(check, job) for job in jobs}


def get_selected_jobs(request: pytest.FixtureRequest) -> list:
    """Return the ``job`` parameter of every selected test that uses the requesting fixture."""
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return [item.callspec.params["job"] for item in dependent_tests]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


# Simulate large-table execution with many small tasks and no automatic broadcast joins.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.shuffle.partitions": 5,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


class PlannedFailure(Exception):
    """Raised to simulate the application being killed."""


class FailingStore(Store):
    """A store that raises ``PlannedFailure`` after its ``nth`` completed write to ``table``."""

    def __init__(self, store: Store, table: Table, nth: int = 1) -> None:
        super().__init__(store.spark, store.root)
        self._table, self._writes_left = table, nth

    def _write(self, table: Table, *args: object) -> int:
        row_count = super()._write(table, *args)
        self._writes_left -= table == self._table
        if not self._writes_left:
            raise PlannedFailure(str(table))
        return row_count
