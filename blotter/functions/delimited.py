"""Column expressions for parsing and formatting quoted, delimited lines.

Spark's CSV parser skips blank lines, repairs malformed quoting and prunes unused columns, so it cannot be
used to validate a line. These expressions can, and they also run in the JVM.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    contains,
    endswith,
    flatten,
    lit,
    replace,
    split,
    startswith,
    transform,
    when,
)


def split_fields(line: Column | str, delimiter: str = ",", quote: str = '"') -> Column:
    """Split a line into unquoted, untrimmed fields, or return null if a quote is misplaced or unclosed.

    A doubled quote inside a quoted field is an escaped quote. A blank line has one empty field. Input that
    contains a line feed returns null.
    """
    if len(delimiter) != 1 or len(quote) != 1:
        raise ValueError(
            f"The delimiter and the quote must be one character each, not {delimiter!r} and {quote!r}."
        )
    # Split the line on quotes and rejoin the segments, replacing each unquoted delimiter with a line feed.
    # This is much faster than a regex match per field. A line feed is appended as a sentinel for the last segment.
    separator = lit(delimiter)
    line_feed = lit("\n")

    def rewrite_segment(segment: Column, index: Column) -> Column:
        """Return the rewritten segment in an array, or null for invalid quoting. ``flatten`` propagates the null."""
        is_first = index == 0
        is_last = endswith(segment, line_feed)
        has_valid_start = (
            is_first | startswith(segment, separator) | (segment == line_feed)
        )
        has_valid_end = is_last | endswith(segment, separator)
        without_sentinel = when(is_last, replace(segment, line_feed)).otherwise(segment)
        return (
            # Odd segments are inside quotes. An empty even segment after one indicates an escaped (doubled) quote.
            when(index % 2 == 1, when(~is_last, array(segment)))
            .when(segment == "", array(when(is_first, "").otherwise(quote)))
            .when(
                has_valid_start & has_valid_end,
                array(replace(without_sentinel, separator, line_feed)),
            )
        )

    segments = split(concat(line, line_feed), re.escape(quote))
    fields = split(array_join(flatten(transform(segments, rewrite_segment)), ""), "\n")
    return when(~contains(line, line_feed), fields)


def quote_field(text: Column | str) -> Column:
    """Format text as a single-line CSV field, replacing line breaks with spaces and quoting only when needed."""
    single_line = replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))
    quote = lit('"')
    needs_quotes = contains(text, lit(",")) | contains(text, quote)
    return when(
        needs_quotes, concat(quote, replace(single_line, quote, lit('""')), quote)
    ).otherwise(single_line)


def join_fields(*fields: Column) -> Column:
    """Join fields into a comma-separated line, writing nulls as empty fields."""
    empty = lit("")
    return concat_ws(",", *(coalesce(field, empty) for field in fields))
