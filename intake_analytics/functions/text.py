"""Name normalization, and identifier formatting and parsing."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    repeat,
    trim,
)

from intake_analytics.functions.columns import ColumnOrName, as_column


def plain_name(name: ColumnOrName) -> Column:
    """Normalize a name to lowercase Unicode NFC, trimming and collapsing whitespace.

    Spark has no built-in Unicode normalization, so that step uses a pandas UDF. Apply this to
    distinct names rather than to every log row.
    """

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text), na_action="ignore"
        )

    return trim(regexp_replace(lower(normalize_nfc(name)), r"[ \t\r\n]+", " "))


def padded_id(prefix: str, number: ColumnOrName, digits: int) -> Column:
    """Zero-pad the number to ``digits`` digits and prefix it; longer numbers are not truncated."""
    text = as_column(number).cast("string")
    return concat(lit(prefix), repeat(lit("0"), digits - length(text)), text)


def log_id(number: ColumnOrName) -> Column:
    """Format a log id as ``L`` followed by the number zero-padded to ten digits."""
    return padded_id("L", number, digits=10)


def parse_log_number(identifier: ColumnOrName) -> Column:
    """Extract the number from a log id; null if the id does not match the expected format."""
    return regexp_extract(identifier, r"\AL(\d{10})\z", 1).try_cast("long")
