"""Column expressions for parsing string fields into typed values.

Every parser returns null for malformed input, regardless of the session's ANSI mode, time zone or locale. A regex
check guards each cast, because casts are too permissive and failed casts are slow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    endswith,
    length,
    lit,
    lpad,
    nullif,
    regexp_like,
    replace,
    startswith,
    substring,
    when,
)

from blotter.functions.geo import is_finite

# Source file conventions: the offence code width, and the prefixes of a true flag and an index flag.
CODE_WIDTH = 4
TRUE_PREFIX = "t"
INDEX_PREFIX = "I"

# Field formats used in the exports. Timestamps are formatted as MM/dd/yyyy hh:mm:ss a.
_DATE_TIME = r"\A\d\d/\d\d/(?!0000)\d{4} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def parse_date(text: Column) -> Column:
    """Parse the date from a US-format 12-hour timestamp. The time must be present and valid, but is discarded."""
    iso_date = concat_ws(
        "-", substring(text, 7, 4), substring(text, 1, 2), substring(text, 4, 2)
    )
    return when(regexp_like(text, lit(_DATE_TIME)), iso_date.try_cast("date"))


def parse_hour(text: Column) -> Column:
    """Parse the hour (0 to 23) from a US-format 12-hour timestamp, without time zone conversion."""
    is_pm = endswith(text, lit("PM")).cast("int")
    hour = substring(text, 12, 2).try_cast("int") % 12 + is_pm * 12
    return when(regexp_like(text, lit(_DATE_TIME)), hour)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return when(regexp_like(text, lit(_INTEGER)), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double. An exponent and surrounding spaces are allowed."""
    number = text.try_cast("double")
    return when(regexp_like(text, lit(_DECIMAL)) & is_finite(number), number)


def parse_flag(text: Column, prefix: str = TRUE_PREFIX) -> Column:
    """Return whether the text starts with ``prefix``. Case-sensitive, so ``TRUE`` parses as false."""
    return startswith(text, lit(prefix))


def pad_code(code: Column, width: int = CODE_WIDTH) -> Column:
    """Left-pad a code with zeros and replace every space with a zero. Longer codes are not truncated."""
    padded = when(length(code) < width, lpad(code, width, "0")).otherwise(code)
    return replace(padded, lit(" "), lit("0"))
