"""Row numbering, top-k and exact quantiles that avoid sorting a whole table or a hot group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
)

from blotter.operators.joins import lookup_join
from blotter.operators.sketches import FAN_IN
from blotter.workspace import checkpoint

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID in the upper bits.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Sort the rows and add a consecutive ``row_no`` starting at 1. Output partitions follow the sort order.

    Each range partition numbers its own rows, offset by the sizes of the preceding partitions. Ties are broken
    by source partition, so a long run of equal keys can be split across partitions. Spark sizes the ranges by
    compressed bytes unless ``num_partitions`` requests a fixed number with equal row counts.
    """
    tagged = df.withColumn("_source", spark_partition_id())
    sort_keys = [*order_by, "_source"]
    partitioned = (
        tagged.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions
        else tagged.repartitionByRange(*sort_keys)
    )
    partitioned = partitioned.sortWithinPartitions(*sort_keys)
    # Range bounds are resampled on every evaluation, so checkpoint to keep them stable.
    indexed = checkpoint(
        partitioned.select(*df.columns, monotonically_increasing_id().alias("_place"))
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    starts = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    first_row_no = get(
        expr(f"array({', '.join(f'{start}L' for start in starts)})"), partition_id
    )
    row_offset = pmod("_place", lit(1 << _POSITION_BITS))
    return indexed.select(*df.columns, (first_row_no + row_offset).alias("row_no"))


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the top ``k`` rows with their rank as ``row_no``. Each task keeps a heap, so only k rows are ranked.

    A single task merges all the heaps, so inputs with many files are first reduced per group of ``fan_in`` partitions.
    """
    if len(df.inputFiles()) > fan_in:
        tagged = df.withColumn("_branch", floor(spark_partition_id() / fan_in))
        df = top_rows_per_group(tagged, ["_branch"], order_by, k).select(*df.columns)
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their rank as ``row_no``.

    Spark also applies the rank limit before the shuffle, so a hot group receives at most k rows from each task.
    """
    ranked = df.withColumn(
        "row_no", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("row_no") <= k)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    bin_width: float,
) -> DataFrame:
    """Return each group's row count ``n`` and an exact nearest-rank percentile column per entry in ``percentiles``.

    Each target rank is narrowed to a histogram bin, then a range partition, then a value. Only the distinct
    values in the target bins are shuffled, and no window is larger than a histogram or a partition.
    ``value_column`` must be finite. ``bin_width`` only affects performance; aim for a few hundred bins.
    """
    binned = df.select(
        *keys, value_column, floor(col(value_column) / bin_width).alias("_bin")
    )
    # Wrapping the keys in a struct makes the joins null-safe.
    group_key = struct(*keys)
    bin_keys = ["_group", "_bin"]
    slice_keys = ["_group", "_bin", "_slice"]
    ranks_sql = ", ".join(
        f"named_struct('percent', {p}, 'rank', ({p} * n + 99) div 100)"
        for p in percentiles.values()
    )
    histogram = (
        binned.groupBy(*keys, "_bin")
        .count()
        .select(group_key.alias("_group"), "_bin", "count")
        .withColumn("n", F.sum("count").over(Window.partitionBy("_group")))
        .withColumn("_ranks", expr(f"array({ranks_sql})"))
    )
    target_bins = checkpoint(_locate_ranks_in_buckets(histogram, ["_group"], "_bin"))

    candidates = lookup_join(
        binned.withColumn("_group", group_key),
        target_bins.select(*bin_keys),
        bin_keys,
        "left_semi",
    )
    value_counts = (
        candidates.groupBy(*bin_keys, value_column)
        .count()
        .repartitionByRange(*bin_keys, value_column)
    )
    value_counts = checkpoint(value_counts.withColumn("_slice", spark_partition_id()))
    slice_sizes = value_counts.groupBy(*slice_keys).agg(F.sum("count").alias("count"))
    target_slices = _locate_ranks_in_buckets(
        slice_sizes.join(target_bins, bin_keys), bin_keys, "_slice"
    )
    target_values = _locate_ranks_in_buckets(
        value_counts.join(target_slices, slice_keys), slice_keys, value_column
    )
    percentile_columns = [
        F.max(when(array_contains("_ranks.percent", percent), col(value_column))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return (
        target_values.groupBy("_group", "n")
        .agg(*percentile_columns)
        .select("_group.*", "n", *percentiles)
    )


def _locate_ranks_in_buckets(
    buckets: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the buckets that contain one of their group's ``_ranks``, and make those ranks relative to the bucket."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(order_by)
    ) - col("count")
    relative_ranks = transform(
        "_ranks",
        lambda target: target.withField("rank", target["rank"] - col("_before")),
    )
    ranks_in_bucket = F.filter(
        relative_ranks, lambda target: target["rank"].between(1, col("count"))
    )
    buckets_with_ranks = buckets.withColumn("_before", preceding_count).withColumn(
        "_ranks", ranks_in_bucket
    )
    return buckets_with_ranks.filter(size("_ranks") > 0).drop("count", "_before")
