"""Set operations on whole rows, where null equals null and NaN equals NaN.

Both inputs are counted in a single aggregation instead of being joined, so duplicates are combined before the
shuffle and cannot cause skew. A Bloom filter drops rows of ``right`` that cannot be in ``left`` at scan time,
so pass the smaller table as ``left`` when the sizes differ greatly.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    inline,
    least,
    lit,
    sequence,
    xxhash64,
)

from blotter.operators.joins import apply_bloom_filter
from blotter.operators.sketches import estimate_frequent_values

COPIES_PER_CHUNK = 100_000
# A key is hot once it reaches this share of a partition. The minimum share of all rows bounds the number of hot keys.
_HOT_PARTITION_SHARE = 0.1
_MIN_HOT_SHARE = 0.0005


def intersect_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in both inputs."""
    return (
        _count_rows_by_side(left, right)
        .filter((col("_left") > 0) & (col("_right") > 0))
        .select(*left.columns)
    )


def subtract_rows(
    left: DataFrame, right: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Return the rows of ``left`` that are not in ``right``, preserving duplicates.

    ``DataFrame.subtract`` would deduplicate, and ``exceptAll`` would remove only one copy per match. Only rows
    with more than ``copies_per_chunk`` copies are shuffled again, to spread their output across tasks.
    """
    unmatched = _count_rows_by_side(left, right).filter(col("_right") == 0)
    chunk_starts = sequence(lit(0), col("_left") - 1, lit(copies_per_chunk))
    chunks = unmatched.withColumn("_start", explode(chunk_starts))
    is_hot = col("_left") > copies_per_chunk
    chunks = chunks.filter(~is_hot).union(
        chunks.filter(is_hot).repartition(*left.columns, "_start")
    )
    num_copies = least(col("_left") - col("_start"), lit(copies_per_chunk)).cast("int")
    return chunks.withColumn(
        "_copy", explode(array_repeat(lit(True), num_copies))
    ).select(*left.columns)


def deduplicate_hot_keys(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Drop exact duplicate rows only for ``key`` values frequent enough to skew one of ``num_partitions`` partitions.

    Unlike ``distinct``, this neither shuffles the other rows nor holds them in memory. It costs one extra scan of
    the key column.
    """
    min_share = max(_HOT_PARTITION_SHARE / num_partitions, _MIN_HOT_SHARE)
    key_hash = xxhash64(key)
    hot_keys = (
        estimate_frequent_values(
            df.select(key_hash.alias("key")), min_share, min_share / 2
        )
        .select(inline("key"))
        .collect()
    )
    if not hot_keys:
        return df
    is_hot = key_hash.isin([row["item"] for row in hot_keys])
    return df.filter(~is_hot).unionByName(df.filter(is_hot).distinct())


def _count_rows_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    columns = left.columns
    # Cast to a common schema, since equal values only hash the same if their types match.
    cast_columns = [
        col(field.name).cast(field.dataType)
        for field in left.union(right.select(*columns)).schema
    ]
    left, right = left.select(*cast_columns), right.select(*cast_columns)
    right = apply_bloom_filter(right, left, columns)
    combined = left.withColumn("_is_left", lit(True)).union(
        right.withColumn("_is_left", lit(False))
    )
    return combined.groupBy(*columns).agg(
        count_if("_is_left").alias("_left"), count_if(~col("_is_left")).alias("_right")
    )
