"""Helpers for passing input columns through an operator without name collisions."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    sha2,
    struct,
    unhex,
)

from intake_analytics.functions.columns import ColumnOrName


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def text_digest() -> Column:
    """Return the SHA-256 ``digest`` of the text, for use as a join key."""
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def nested_literal(value: object, schema: str) -> Column:
    """Convert nested lists and dictionaries to a single literal column."""
    return from_json(lit(json.dumps(value)), schema)


def fields(struct_col: Column) -> Column:
    """Expand a struct into columns, evaluating it only once even if they are used in a filter."""
    return inline(array(struct_col))


def wrap_rows(docs: DataFrame, *working_cols: ColumnOrName) -> DataFrame:
    """Pack the input columns into a ``row`` struct alongside the operator's ``working_cols``."""
    return docs.select(struct("*").alias("row"), *working_cols)


def unwrap_rows(wrapped_df: DataFrame, *added_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``added_cols``, replacing columns of the same name."""
    input_cols = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return wrapped_df.select(
        *(col("row")[name].alias(name) for name in input_cols), *added_cols
    )


def with_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any of the same name."""
    wrapped_df = wrap_rows(docs, fields(struct_col))
    return unwrap_rows(wrapped_df, *wrapped_df.columns[1:])
