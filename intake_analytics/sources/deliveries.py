"""Parse and validate CSV deliveries: sets of files, each with a header and one record per line.

An entire file is rejected if its header is missing a required column. In accepted files, a line is
malformed if it has invalid quoting or more fields than the header.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    every,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from intake_analytics.functions.columns import with_pushdown_barrier
from intake_analytics.functions.csv_fields import is_simple_line, split_fields, unescape
from intake_analytics.operators.joins import lookup
from intake_analytics.operators.numbering import repeat_rows
from intake_analytics.sources.filesystem import SharedPath

_MISSING_COLUMN_SENTINEL = "-1.2345678E300"


class DeliveryError(ValueError):
    """Raised when a delivery is missing or fails schema validation."""

    def __init__(self, message: str, rejected_files: DataFrame | None = None) -> None:
        """``rejected_files`` lists each rejected ``file`` and its ``missing`` columns."""
        super().__init__(message)
        self.refused = rejected_files


@dataclass(frozen=True)
class Delivery:
    """The files of one delivery, validated against a required schema.

    ``headers`` has one row per ``file``, with its column ``names``, ``missing`` and ``extra``
    columns, and an ``accepted`` flag. ``lines`` has every non-empty ``line`` after a header.
    """

    schema: StructType
    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, schema: StructType
    ) -> "Delivery":
        """Read a CSV file, or a directory recursively. Large files are split across tasks."""
        text_df = _create_reader(spark, path).text(path, lineSep="\n")
        if text_df.isEmpty():
            raise DeliveryError(f"No delivery found in {path}")
        return cls.from_text(select_lines_with_location(text_df), schema)

    @classmethod
    def from_text(cls, lines: DataFrame, schema: StructType) -> "Delivery":
        """Build a delivery from the output of ``select_lines_with_location``.

        ``lines`` must contain complete files in their original read order.
        """
        # Text sources have no line numbers, so the header is filtered out by value. Later lines
        # identical to the header are data, so they are counted here and restored below.
        sort_key = struct("block_start", "row", "line")
        header_candidate = when(col("line").contains(schema.names[0]), col("line"))
        first_lines = (
            lines.withColumn("row", monotonically_increasing_id())
            .filter((col("block_start") == 0) | isnotnull(header_candidate))
            .groupBy("file", header_candidate)
            .agg(
                F.min(sort_key).alias("place"), count(header_candidate).alias("copies")
            )
            .groupBy("file")
            .agg(F.min(struct("place", "copies")).alias("first"))
            .select("file", col("first.place.line").alias("header"), "first.copies")
        )
        headers = _validate_headers(first_lines, schema)
        line = col("line")
        header = col("header")
        copies = col("copies")
        data_lines = (
            lines.select("file", line).join(headers, "file").filter(line != header)
        )
        repeated_headers = headers.filter(copies > 1).withColumns(
            {"line": header, "copies": copies - 1}
        )
        if not repeated_headers.isEmpty():
            data_lines = data_lines.unionByName(repeat_rows(repeated_headers, "copies"))
        return cls(schema, headers, data_lines.filter(line != ""))

    @classmethod
    def from_line_table(cls, lines: DataFrame, schema: StructType) -> "Delivery":
        """Build a delivery from a DataFrame with ``file_id``, ``line_no`` and ``line`` columns."""
        lines = lines.withColumnRenamed("file_id", "file")
        first_lines = lines.groupBy("file").agg(
            F.min("line_no").alias("header_no"),
            min_by("line", "line_no").alias("header"),
        )
        headers = _validate_headers(first_lines, schema)
        data_lines = lines.join(headers, "file").filter(
            col("line_no") > col("header_no")
        )
        return cls(schema, headers, data_lines.filter(col("line") != ""))

    def refused_files(self) -> DataFrame:
        """Return each rejected ``file`` and the columns ``missing`` from its header."""
        return self.headers.filter(~col("accepted")).select("file", "missing")

    def checked_lines(self) -> DataFrame:
        """Return ``lines`` with parsed ``fields`` and any rejection reason in ``problem``."""
        missing_columns_message = concat(lit("file lacks "), array_join("missing", ","))
        rejection_reason = (
            when(~col("accepted"), missing_columns_message)
            .when(isnull("fields"), "broken quoting")
            .when(size("fields") > size("names"), "more fields than the header")
        )
        fields = with_pushdown_barrier(split_fields(col("line")))
        return self.lines.withColumn("fields", fields).withColumn(
            "problem", rejection_reason
        )

    def texts(self) -> DataFrame:
        """Return each valid line's ``file``, required columns as strings, and ``extra_columns``."""
        required_columns = [
            unescape(try_element_at("fields", col("positions")[index])).alias(name)
            for index, name in enumerate(self.schema.names)
        ]
        extra_columns = transform_values(
            "extra_positions",
            lambda _, position: unescape(try_element_at("fields", position)),
        )
        valid_lines = self.checked_lines().filter(isnull("problem"))
        return valid_lines.select(
            "file", *required_columns, extra_columns.alias("extra_columns")
        )

    def rejected_lines(self) -> DataFrame:
        """Return ``file``, ``problem`` and ``line`` for malformed lines and rejected files."""
        rejected_headers = self.headers.filter(~col("accepted")).withColumn(
            "line", col("header")
        )
        is_known_valid = col("accepted") & is_simple_line(col("line"), size("names"))
        lines_to_validate = self.lines.filter(~is_known_valid).unionByName(
            rejected_headers
        )
        validated_lines = replace(self, lines=lines_to_validate).checked_lines()
        return validated_lines.filter(isnotnull("problem")).select(
            "file", "problem", "line"
        )


def describe_rejected_files(rejected_files: DataFrame) -> Iterator[str]:
    """Yield a message for each rejected ``file``, listing its ``missing`` columns.

    Rows are fetched to the driver one partition at a time.
    """
    for file, missing in rejected_files.sortWithinPartitions("file").toLocalIterator():
        yield f"{file} lacks {', '.join(missing)}"


def find_rejected_parquet_files(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Return each non-empty Parquet ``file`` that lacks schema columns, listed in ``missing``.

    With an explicit schema, a missing column is indistinguishable from nulls. Spark fills missing
    columns with their declared default, so a sentinel default lets the executors detect them.
    """
    sentinels = {
        field.name: lit(_MISSING_COLUMN_SENTINEL).cast(field.dataType)
        for field in schema
    }
    read_schema = StructType()
    for field in schema:
        default = (
            f"CAST('{_MISSING_COLUMN_SENTINEL}' AS {field.dataType.simpleString()})"
        )
        read_schema.add(
            field.name, field.dataType, metadata={"EXISTS_DEFAULT": default}
        )
    missing_names = (
        when(every(col(name).eqNullSafe(sentinel)), name)
        for name, sentinel in sentinels.items()
    )
    return (
        spark.read.schema(read_schema)
        .parquet(path)
        .groupBy(col("_metadata.file_path").alias("file"))
        .agg(array_compact(array(*missing_names)).alias("missing"))
        .filter(size("missing") > 0)
    )


def list_delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """List each file's ``path``, ``length`` and ``modificationTime`` without reading it."""
    return _create_reader(spark, path).format("binaryFile").load(path).drop("content")


def select_lines_with_location(text_df: DataFrame) -> DataFrame:
    """Select ``file``, ``block_start`` and ``line`` from a batch or streaming text source."""
    line = col("value")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block_start"),
        line_without_cr.alias("line"),
    )


def _create_reader(spark: SparkSession, path: str) -> DataFrameReader:
    if not SharedPath(spark, path).exists():
        raise DeliveryError(f"No delivery found at {path}")
    return spark.read.option("recursiveFileLookup", True)


def _validate_headers(first_lines: DataFrame, schema: StructType) -> DataFrame:
    def get_position(name: Column) -> Column:
        return array_position("names", name).cast("int")

    required_names = lit(schema.names)
    header = col("header")
    names = when(header != "", transform(split_fields(header), unescape))
    extra_names = array_distinct("extra")
    headers = (
        first_lines.withColumn("names", coalesce(names, array()))
        .withColumn("missing", array_except(required_names, "names"))
        .withColumn("extra", F.filter("names", lambda name: ~name.isin(schema.names)))
        .withColumn("accepted", size("missing") == 0)
        .withColumn("positions", transform(required_names, get_position))
        .withColumn(
            "extra_positions",
            map_from_arrays(extra_names, transform(extra_names, get_position)),
        )
    )
    return lookup(headers)
