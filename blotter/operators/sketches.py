"""Approximate aggregations that use fixed-size, mergeable sketches instead of shuffling every value."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

# Number of partitions whose sketches are merged in a single task.
FAN_IN = 1024

# A frequent-items sketch with m counters has a count error of at most 3.5 / m of the total row count.
_FREQUENCY_ERROR_FACTOR = 3.5
# With high probability, a KLL sketch of size k has a rank error of at most this factor divided by k.
_RANK_ERROR_FACTOR = 4


def estimate_frequent_values(
    df: DataFrame, min_share: float, max_error: float
) -> DataFrame:
    """Find the values in each column whose estimated share of the rows is at least ``min_share``.

    Returns one row with an ``(item, count)`` array per column, or no rows for empty input. Null counts as a value.
    The error is at most ``max_error`` of the row count, and each array has at most ``1 / (min_share - max_error)``
    items.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share.")
    max_items = math.ceil(1 / (min_share - max_error))
    num_counters = max(max_items, math.ceil(_FREQUENCY_ERROR_FACTOR / max_error))
    merged = _tree_aggregate_sketches(
        df, "approx_top_k_accumulate", "approx_top_k_combine", num_counters
    )
    top_items = {
        name: expr(f"approx_top_k_estimate(`{name}`, {max_items})")
        for name in df.columns
    }
    min_count = col("_n") * min_share
    return merged.select(
        *(
            F.filter(top_items[name], lambda item: item["count"] >= min_count).alias(
                name
            )
            for name in top_items
        )
    )


def estimate_quantiles(
    df: DataFrame, probabilities: Sequence[float], rank_error: float
) -> DataFrame:
    """Return one row with the count ``n`` and quantile ``estimates`` of a single double column, or no rows if empty."""
    sketch_size = math.ceil(_RANK_ERROR_FACTOR / rank_error)
    merged = _tree_aggregate_sketches(
        df.toDF("value"), "kll_sketch_agg_double", "kll_merge_agg_double", sketch_size
    )
    ranks_sql = ", ".join(f"{probability}D" for probability in probabilities)
    return merged.selectExpr(
        "_n AS n",
        f"kll_sketch_get_quantile_double(value, array({ranks_sql})) AS estimates",
    )


def estimate_distinct_count(column: str, precision: int = 14) -> Column:
    """Estimate the number of distinct non-null values with HyperLogLog (0.8% standard error by default)."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    hashed = when(isnotnull(column), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed, precision))


def _tree_aggregate_sketches(
    df: DataFrame, build_function: str, merge_function: str, sketch_size: int
) -> DataFrame:
    """Return the row count ``_n`` and a sketch per column, merging within groups of partitions and then across them."""
    partial_sketches = df.groupBy(floor(spark_partition_id() / FAN_IN)).agg(
        count("*").alias("_n"),
        *(
            expr(f"{build_function}(`{name}`, {sketch_size})").alias(name)
            for name in df.columns
        ),
    )
    # Group by a constant key so that tasks with no rows do not emit empty sketches.
    return partial_sketches.groupBy(lit(True)).agg(
        F.sum("_n").alias("_n"),
        *(
            expr(f"{merge_function}(`{name}`, {sketch_size})").alias(name)
            for name in df.columns
        ),
    )
