"""Count and collect values per key, pre-aggregating as much as possible before each shuffle."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    min_by,
    negative,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count, ``n``, for each distinct key. Nulls form their own group."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def total(count: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(count), lit(0))


def weighted_mean(value: Column) -> Column:
    """Return the mean of ``value`` weighted by the count column ``n``, or null for empty input."""
    return try_divide(F.sum(value * col("n")), F.sum("n"))


def most_frequent(*values: str, count: str = "n") -> Column:
    """Return the struct of ``values`` with the highest ``count``, breaking ties by ascending value."""
    return min_by(struct(*values), struct(negative(count), *values))


def collect_ordered_lists(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order_by: tuple[str, str],
    output_col: str,
) -> DataFrame:
    """Collect each key's values into a list sorted by the two ``order_by`` columns, keeping nulls and duplicates.

    A hot key is sorted in chunks, one per value of the first sort column. The final aggregation only concatenates
    the chunks, so it needs little more memory than the list it returns.
    """
    major, minor = order_by
    chunks = df.groupBy(*keys, major).agg(
        sort_array(collect_list(struct(minor, value)))[value].alias("piece")
    )
    sorted_chunks = sort_array(collect_list(struct(major, "piece")))
    return chunks.groupBy(*keys).agg(flatten(sorted_chunks["piece"]).alias(output_col))


def cogroup(
    sides: Mapping[str, DataFrame], keys: Sequence[str], value: str
) -> DataFrame:
    """Return one row per key in any side, with each side's sorted values in a column named after that side.

    Nulls and duplicates are kept, and a side without the key gives an empty list. Values are shuffled as counts
    and only expanded in the final projection.
    """
    tagged = [
        df.select(*keys, value, lit(name).alias("side")) for name, df in sides.items()
    ]
    counts = count_by(reduce(DataFrame.unionByName, tagged), *keys, "side", value)
    runs = {
        name: collect_list(when(col("side") == name, struct(value, "n")))
        for name in sides
    }
    return counts.groupBy(*keys).agg(
        *(_expand_runs(runs[name], value).alias(name) for name in sides)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by the numeric column ``key``."""
    buffered = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_key_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered = []
        buffered.append(batch[last_key_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _expand_runs(runs: Column, value: str) -> Column:
    return flatten(
        transform(
            sort_array(runs), lambda run: array_repeat(run[value], run["n"].cast("int"))
        )
    )
