"""Small helpers for passing and ordering columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, asc_nulls_last, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def move_to_front(leading_columns: Iterable[str], columns: Iterable[str]) -> list[str]:
    """Return ``leading_columns`` followed by the remaining ``columns`` in their original order."""
    return list(dict.fromkeys([*leading_columns, *columns]))


def nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return ascending sort keys with nulls last; Spark sorts nulls first by default."""
    return [asc_nulls_last(name) for name in columns]


def with_pushdown_barrier(value: ColumnOrName) -> Column:
    """Block predicate pushdown through an expensive column that will be used in a filter.

    Spark would otherwise inline the expression into the filter and evaluate it twice. A filter on
    a generator's output cannot be pushed below the generator.
    """
    return explode(array(value))
