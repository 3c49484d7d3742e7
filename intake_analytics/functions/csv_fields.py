"""Strict CSV line parsing and type casting.

Spark's CSV reader maps columns by position across all files in a folder and tolerates malformed
quoting. Deliveries need each file mapped by its own header and malformed lines quarantined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DoubleType, LongType

from intake_analytics.functions.numeric import finite

# Strings that upstream sources use for missing values.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_BARE_TEXT = r'[^",]*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|{_BARE_TEXT})'
_VALID_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_TEXT_BEFORE_COMMA = f'"?+((?<="){_QUOTED_TEXT}|{_BARE_TEXT})"?+,'
_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_NUMBER_PARTS = r"\A *+[+-]?(\d*+)\.?(\d*+)[eE]?([+-]?\d*+)"


def split_fields(line: Column) -> Column:
    """Split a line into fields, leaving inner quotes escaped; null if the quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_TEXT_BEFORE_COMMA))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE), fields
    )


def is_simple_line(line: Column, max_fields: Column) -> Column:
    """Check, without splitting, that a line has no quotes and at most ``max_fields`` fields."""
    return ~line.contains('"') & (
        call_function("substring_index", line, lit(","), max_fields) == line
    )


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by ``split_fields``."""
    return replace(field, lit('""'), lit('"'))


def is_null_marker(text: Column) -> Column:
    """Check whether the text is null or one of ``NULL_MARKERS``."""
    return text.isNull() | text.isin(*NULL_MARKERS)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null for null markers and invalid values.

    Numbers must be finite decimals, with an optional sign, exponent and surrounding spaces.
    Integers may have a zero fractional part, such as ``34.0``.
    """
    if not isinstance(data_type, DoubleType | LongType):
        return when(~is_null_marker(text), text.try_cast(data_type))
    numeric_text = when(text.rlike(_NUMBER), text)
    if isinstance(data_type, DoubleType):
        return finite(numeric_text.try_cast("double"))
    return coalesce(numeric_text.try_cast("long"), _integer_or_null(numeric_text))


def _integer_or_null(text: Column) -> Column:
    """Parse an integer or return null; check the digits, as a double could lose a tiny fraction."""
    int_part, frac_part, exponent = (
        regexp_extract(text, _NUMBER_PARTS, i) for i in (1, 2, 3)
    )
    num_digits = length(rtrim(concat(int_part, frac_part), lit("0")))
    is_integer = num_digits - length(int_part) <= zeroifnull(
        exponent.try_cast("double")
    )
    in_range = F.abs(text.try_cast("double")) < 1e19
    value = text.try_cast("decimal(20,0)").try_cast("long")
    return when(num_digits == 0, 0).when(is_integer & in_range, value)
