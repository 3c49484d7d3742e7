"""CSV exports that are compatible with other tools and preserve values on a round trip."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from intake_analytics.functions.columns import nulls_last
from intake_analytics.operators.numbering import add_row_numbers_by_run, sort_with_salt

# UTF-8 with a header, embedded quotes doubled, whitespace preserved and nulls as empty fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvExport:
    """A named CSV export that manages ``<folder>/<name>`` and modifies nothing outside it."""

    name: str
    schema: StructType

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}"

    def write(
        self,
        rows: DataFrame,
        folder: str,
        order_by: Sequence[str] = (),
        single_file: bool = False,
    ) -> None:
        """Overwrite the export. ``order_by`` sorts rows globally, across files in filename order.

        ``single_file`` writes all rows in one task, so use it only for small downloads.
        """
        rows = rows.select(self.schema.names)
        if single_file:
            rows = rows.repartition(1)
            rows = rows.sortWithinPartitions(nulls_last(order_by)) if order_by else rows
        elif order_by:
            rows = sort_with_salt(rows, order_by)
        rows.write.csv(
            self.path(folder), mode="overwrite", emptyValue="", **_CSV_OPTIONS
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the export with its schema. Empty strings are read as null."""
        return spark.read.csv(
            self.path(folder), self.schema, multiLine=True, **_CSV_OPTIONS
        )

    def read_in_order(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the export and add a 1-based ``position`` across files in filename order."""
        return add_row_numbers_by_run(
            self.read(spark, folder), col("_metadata.file_name"), "position"
        )
