"""Read and write declared tables over JDBC. Each layer maps to a database schema."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import replace

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json
from pyspark.sql.types import DoubleType, MapType, NumericType, StructField

from intake_analytics.functions.numeric import finite
from intake_analytics.sources.scratch import materialize, is_local_mode, scratch_scope
from intake_analytics.sources.store import Table, IncompleteWriteError

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.intake.database."
_DEFAULT_OPTIONS = {
    "batchsize": "10000",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
    # The database's collation may ignore case or trailing spaces when comparing strings.
    "pushDownPredicate": "false",
}
_MAX_LOAD_ATTEMPTS = 3


class DatabaseUnreachableError(ConnectionError):
    """Raised when a database connection cannot be opened."""


class Database:
    """A database identified by a JDBC URL; ``options`` are Spark JDBC options, such as ``driver``.

    ``max_connections`` limits how many tasks access the database concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ) -> None:
        self.spark = spark
        self._url = url
        self._options = dict(options or {})
        self._connections = max_connections

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by ``spark.intake.database.url``, or None if unset.

        Other settings with the same prefix become JDBC options.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options.pop("url"), options) if "url" in options else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database for testing. It is process-local and opens no port."""
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {SETTINGS_PREFIX}url to a database that executors can reach"
            )
        # Discard log output, or Derby leaves a log file in the working directory.
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
        return cls(spark, f"jdbc:derby:memory:intake{uuid.uuid4().hex};create=true")

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table, creating its schema if needed, and return the row count.

        Rows are loaded into a temporary table first, so a failure leaves the target unchanged.
        Tasks commit independently, so a task lost just after its commit inserts duplicates on
        retry. The row count is therefore validated, and the load is retried on a mismatch.
        """
        self._create_schema(table.layer)
        temp_table = replace(table, name=f"{table.name}_draft")
        options = {
            **_DEFAULT_OPTIONS,
            "numPartitions": str(self._connections),
            **self._options,
        }
        with scratch_scope(self.spark):
            df = materialize(
                df.select([_to_database_column(field) for field in table.schema])
            )
            expected_count = df.count()
            for _ in range(_MAX_LOAD_ATTEMPTS):
                df.write.jdbc(self._url, str(temp_table), "overwrite", options)
                if (actual_count := self.count(temp_table)) == expected_count:
                    self._put_in_place(temp_table, table)
                    logger.info(
                        "%s: %d rows written to the database", table, actual_count
                    )
                    return actual_count
        raise IncompleteWriteError(
            f"The database took {actual_count} rows of {table}, not {expected_count}"
        )

    def count(self, table: Table) -> int:
        """Return the table's row count, computed in the database."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result_set.next()
            return result_set.getLong(1)

    def read(self, table: Table, split_on: str | None = None) -> DataFrame:
        """Read the full table in parallel and cast it to its declared types.

        Rows are partitioned by ``split_on`` (default: the first numeric column) modulo the
        connection limit. With range partitioning, a single outlier would skew the partitions.
        """
        numeric_columns = (
            field.name
            for field in table.schema
            if isinstance(field.dataType, NumericType)
        )
        split_on = split_on or next(numeric_columns, None)
        predicates = self._remainder_conditions(split_on) if split_on else None
        options = {**_DEFAULT_OPTIONS, **self._options}
        df = self.spark.read.jdbc(
            self._url, str(table), predicates=predicates, properties=options
        )
        return df.select([_from_database_column(field) for field in table.schema])

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        try:
            if driver := self._options.get("driver"):
                # DriverManager can only find drivers from ``spark.jars`` through this registry.
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                    driver
                )
            connection = jvm.java.sql.DriverManager.getConnection(self._url, properties)
        except Py4JJavaError as error:
            raise DatabaseUnreachableError("Cannot connect to the database") from error
        with closing(connection):
            yield connection

    def _create_schema(self, name: str) -> None:
        # Not every database supports CREATE SCHEMA IF NOT EXISTS.
        with self._connect() as connection:
            if name.lower() not in _fetch_names(
                connection.getMetaData().getSchemas(), "TABLE_SCHEM"
            ):
                connection.createStatement().executeUpdate(f"CREATE SCHEMA {name}")

    def _put_in_place(self, temp_table: Table, table: Table) -> None:
        """Drop ``table`` and rename ``temp_table`` to replace it, in one transaction."""
        is_derby = self._url.startswith("jdbc:derby")
        rename_sql = (
            "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            metadata = connection.getMetaData()
            schema_name = (
                table.layer.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.layer
            )
            existing_tables = _fetch_names(
                metadata.getTables(None, schema_name, "%", None), "TABLE_NAME"
            )
            connection.setAutoCommit(False)
            try:
                if table.name.lower() in existing_tables:
                    statement.executeUpdate(f"DROP TABLE {table}")
                statement.executeUpdate(rename_sql.format(temp_table, table.name))
                connection.commit()
            finally:
                connection.rollback()

    def _remainder_conditions(self, column: str) -> list[str]:
        with self._connect() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        quoted_column = f"{quote}{column}{quote}"
        int_expr = f"CASE WHEN {quoted_column} BETWEEN -1E9 AND 1E9 THEN CAST({quoted_column} AS INTEGER) ELSE 0 END"
        partition_expr = f"ABS(MOD({int_expr}, {self._connections}))"
        return [
            f"{partition_expr} = {partition_id}"
            for partition_id in range(self._connections)
        ]


@contextmanager
def named_or_embedded(
    spark: SparkSession, database: Database | None
) -> Iterator[Database]:
    """Yield the given or configured database, falling back to an embedded one dropped on exit."""
    if database := database or Database.from_settings(spark):
        yield database
        return
    database = Database.embedded(spark)
    try:
        yield database
    finally:
        # Derby signals a successful drop by raising a connection error.
        database_to_drop = Database(
            spark, database._url.replace("create=true", "drop=true")
        )
        with suppress(DatabaseUnreachableError), database_to_drop._connect():
            pass


def _fetch_names(result_set: JavaObject, column: str) -> set[str]:
    with closing(result_set):
        return {
            result_set.getString(column).lower() for _ in iter(result_set.next, False)
        }


def _to_database_column(field: StructField) -> Column:
    """Serialize maps to JSON and null out NaN and infinity, which not all databases support."""
    convert = {MapType: to_json, DoubleType: finite}.get(type(field.dataType), col)
    return convert(field.name).alias(field.name)


def _from_database_column(field: StructField) -> Column:
    if isinstance(field.dataType, MapType):
        return from_json(field.name, field.dataType).alias(field.name)
    return col(field.name).cast(field.dataType).alias(field.name, metadata={})
