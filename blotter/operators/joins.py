"""Skew-aware equi-joins between a large fact table and a lookup table."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from blotter.operators.sketches import estimate_frequent_values

logger = logging.getLogger(__name__)

BROADCAST_LIMIT_SETTING = "spark.blotter.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
# Number of salt buckets per join key in a salted join.
DEFAULT_SALTS = 10

# A right or full join would return the unmatched replicas of a lookup row as extra rows.
JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

_BYTES_PER_FIELD = 8
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)
_UNHASHABLE = re.compile(r"\b(map<|variant\b)")
# Keys below this share of the rows are left to adaptive query execution (AQE). This bounds the list of hot keys.
_MIN_HOT_SHARE = 0.0005
# Maximum number of 64-bit words in a Bloom filter, which caps its broadcast at 24 MB of rows.
_BLOOM_FILTER_WORDS = 1 << 20


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, and a skew-aware shuffle join otherwise.

    The size check and hot key detection may each scan their side an extra time, so checkpoint a side that is
    expensive to compute. With ``null_safe``, null keys match each other.
    """
    _check_join_type(how)
    if null_safe:
        join_key = struct(*on)
        keyed_lookup = lookup.withColumn("_key", join_key).drop(*on)
        return lookup_join(
            facts.withColumn("_key", join_key), keyed_lookup, ["_key"], how
        ).drop("_key")
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    if facts.isStreaming:
        return salted_join(facts, lookup, on, how, spread_by=spark_partition_id()).drop(
            "salt"
        )
    return hot_key_join(facts, lookup, on, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes the size check of ``lookup_join``. Meant for joins without hot keys."""
    return broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is smaller than ``spark.blotter.broadcastLimitBytes``.

    The size is measured from the data. The optimiser's estimate comes from compressed files and can be a hundred
    times too low, so it is only used to reject a stored table without scanning it.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    if _estimate_stored_bytes(df) >= limit:
        return False
    row_bytes = lit(_BYTES_PER_FIELD * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH):
            row_bytes += zeroifnull(octet_length(df[field.name].cast("string")))
    return df.agg(zeroifnull(F.sum(row_bytes))).first()[0] < limit


def _estimate_stored_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of a projection of a stored table; return 0 for any other plan."""
    execution = df._jdf.queryExecution()
    source = execution.analyzed()
    while source.nodeName() == "Project":
        source = source.child()
    return (
        execution.optimizedPlan().stats().sizeInBytes()
        if source.nodeName() == "LogicalRelation"
        else 0
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Run a shuffle join with every key split into ``salts`` buckets, adding the bucket as the column ``salt``.

    Each lookup row is replicated to every bucket. A fact row's salt is a hash of ``spread_by``, typically its
    id, so it is deterministic across task retries. In batch queries, ``hot_key_join`` further splits any bucket
    that is still too large for one task, because the cluster is huge or the bucket's rows are duplicates.
    """
    _check_join_type(how)
    if salts < 1:
        raise ValueError(f"salts must be at least 1, not {salts}.")
    salted = facts.withColumn("salt", pmod(xxhash64(spread_by), lit(salts)).cast("int"))
    replicas = lookup.withColumn("salt", explode(sequence(lit(0), lit(salts - 1))))
    if facts.isStreaming:
        return salted.join(replicas.hint("merge"), [*on, "salt"], how)
    return hot_key_join(salted, replicas, [*on, "salt"], how)


def hot_key_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts only the hot keys, to avoid replicating all of a large lookup table.

    A key, including null, is hot if it would fill a shuffle partition on its own. Its rows are salted by source
    partition id, which separates even exact duplicates, and by the first hashable non-key column, typically an id,
    which separates the rows of a table clustered by the join key. Both are deterministic across retries.
    """
    _check_join_type(how)
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_share = max(1 / num_partitions, _MIN_HOT_SHARE)
    key_hash = xxhash64(*on)
    hot_keys = (
        estimate_frequent_values(
            facts.select(key_hash.alias("key")), min_share, min_share / 2
        )
        .select(inline("key"))
        .collect()
    )
    logger.info(
        "Joining on %s by shuffle, with %d hot keys", ", ".join(on), len(hot_keys)
    )
    if not hot_keys:
        return facts.join(lookup.hint("merge"), list(on), how)
    salts = when(
        key_hash.isin([key["item"] for key in hot_keys]), num_partitions
    ).otherwise(1)
    non_key_cols = [
        f"`{name}`"
        for name, dtype in facts.dtypes
        if name not in on and not _UNHASHABLE.search(dtype)
    ]
    salt_hash = F.hash(*on, *non_key_cols[:1]).cast("long") + spark_partition_id()
    salted = facts.withColumn("_salt", pmod(salt_hash, salts))
    replicas = lookup.withColumn("_salt", explode(sequence(lit(0), salts - 1)))
    return salted.join(replicas.hint("merge"), [*on, "_salt"], how).drop("_salt")


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop most rows with no match in ``keys_df``, without shuffling ``df``. Key types must match on both sides.

    The keys are hashed into a fixed-size Bloom filter. It has no false negatives, but the false positive rate grows
    as it fills, to about one in seven at ten million keys. An exact join or aggregate must follow.
    """
    key_hash = xxhash64(*on)
    word = pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitset = keys_df.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    return df.join(
        broadcast(bitset),
        (word == col("_word")) & (bit.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def complete_grid(
    counts: DataFrame,
    row_labels: DataFrame,
    column_labels: DataFrame,
    num_tiles: int = 16,
) -> DataFrame:
    """Fill a sparse table of ``counts`` with zeros, so that it has a cell for every row and column label.

    Row labels are hashed into tiles and column labels are replicated to every tile, so neither axis has to fit
    in one task and the join produces only the cells in the result.
    """
    tiled_rows = row_labels.withColumn(
        "_tile", pmod(F.hash(*row_labels.columns), lit(num_tiles))
    )
    tiled_columns = column_labels.withColumn(
        "_tile", explode(sequence(lit(0), lit(num_tiles - 1)))
    )
    labels = [*row_labels.columns, *column_labels.columns]
    cells = tiled_rows.join(tiled_columns, "_tile").select(*labels)
    return cells.join(counts, labels, "left").fillna(
        0, [name for name in counts.columns if name not in labels]
    )


def _check_join_type(how: str) -> None:
    if how not in JOIN_TYPES:
        raise ValueError(
            f"The join type must be one of {', '.join(JOIN_TYPES)}, not {how!r}."
        )
