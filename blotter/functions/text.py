"""Column expressions for tokenising free text and formatting report values."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    transform,
    translate,
)

MAP_SEARCH_PREFIX = "https://maps.example/search/"


def words(text: Column | str) -> Column:
    """Tokenise text into lower-cased sequences of Unicode letters and numbers, preserving order."""
    return transform(
        regexp_extract_all(text, lit(r"[\p{L}\p{N}]++"), 0), lambda word: lower(word)
    )


def ascii_upper(text: Column | str) -> Column:
    """Upper-case ASCII letters only."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def point_label() -> Column:
    """Format the row's coordinates as ``latitude, longitude``."""
    return _format_point(", ")


def map_url(prefix: str = MAP_SEARCH_PREFIX) -> Column:
    """Build a map search URL for the row's coordinates."""
    return concat(lit(prefix), _format_point(","))


def _format_point(separator: str) -> Column:
    return concat(
        col("latitude").cast("string"), lit(separator), col("longitude").cast("string")
    )


def format_count_line(key_col: str, count_col: str = "n") -> Column:
    """Format a row as ``key = count``, writing a null key as ``null``."""
    return format_string("%s = %s", key_col, count_col)


def format_density_line() -> Column:
    """Format a row of a ring density table as ``(ring,density)``."""
    return format_string("(%s,%s)", "ring_km", "density_per_km2")
