"""Native Spark expressions for text, word arrays and spans.

An array referenced inside a lambda must be its own column, or Spark re-evaluates its expression for each element.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    get,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters only."""
    # ``translate`` allocates a string per character, so use it only for non-ASCII text, where ``lower`` could be wrong.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def hash_ngrams(tokens: Column | str, n: int) -> Column:
    """Return the hash of every n-gram in ``tokens``, ordered by start position."""
    return transform(
        index_range(size(tokens) - n + 1),
        lambda start: xxhash64(*(get(tokens, start + offset) for offset in range(n))),
    )


def common_prefix_length(left: Column | str, right: Column | str) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    matches = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (array_position(array_append(matches, False), False) - 1).cast("int")


def merge_spans(df: DataFrame) -> DataFrame:
    """Sort the half-open ``(start, end)`` intervals in ``spans`` and merge those that overlap or are adjacent."""
    endpoints_df = df.withColumns(
        {field: sort_array(f"spans.{field}") for field in ("start", "end")}
    )
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    starts = F.filter(
        "start", lambda start, i: coalesce(start > get("end", i - 1), lit(True))
    )
    ends = F.filter(
        "end", lambda end, i: coalesce(get("start", i + 1) > end, lit(True))
    )
    merged = zip_with(starts, ends, span)
    return endpoints_df.withColumn("spans", merged).drop("start", "end")


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def total_span_length(spans_col: str) -> Column:
    """Return the total length of already merged spans, or 0 for null."""
    total = aggregate(
        spans_col, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
    return zeroifnull(total)
