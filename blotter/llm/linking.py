"""Link similar members within groups, without materialising all pairs or loading a whole group into one task.

Each group is split into blocks of bounded weight. The first pass compares members within each block and against the
group's pivot, which is enough to resolve a large group of near-duplicates. The second pass compares only unmatched
members (those not connected to the pivot) against the other blocks. Members that are already connected are never
compared, and only a forest of links is returned. Groups with many unmatched members have quadratic cost, so they can
be returned unfinished for the caller to split further.
"""

import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from blotter.llm.batches import Batches
from blotter.operators.components import merge_roots
from blotter.operators.grouping import rebatch_by_key
from blotter.operators.joins import broadcast_if_small, lookup_join
from blotter.session import get_shuffle_partitions
from blotter.workspace import ScratchSpace

# A predicate returns a mask of the matching row pairs ``(left[i], right[i])``. A factory builds one for a batch.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
PairPredicateFactory = Callable[[pa.RecordBatch], PairPredicate]

# Each large group's unmatched block count is a single small row, so many fit in one file.
_LARGE_GROUPS_PER_FILE = 10_000


class LinkResult(NamedTuple):
    """``(source, target)`` links, and the ``node`` of each member of an unfinished group (None if there are none)."""

    links: DataFrame
    unfinished: DataFrame | None


def link_alike(
    members: DataFrame,
    payloads: DataFrame,
    comparison: PairPredicateFactory,
    block_weight: int,
    scratch: ScratchSpace,
    max_stray_blocks: float = math.inf,
) -> LinkResult:
    """Return links that form the same connected components as linking every matching pair in each group.

    ``members`` has ``(group, node, weight)`` rows. ``payloads`` holds the columns that ``comparison`` reads, and is
    joined on the shared columns after singleton groups are dropped. A task holds about twice ``block_weight`` at a
    time. Groups with more than ``max_stray_blocks`` blocks of unmatched members are left unfinished.
    """
    n_blocks = least(ceil(F.sum("weight") / block_weight), F.count("*"))
    group_sizes = members.groupBy("group").agg(
        F.min("node").alias("pivot"), n_blocks.alias("blocks"), F.count("*").alias("n")
    )
    groups = scratch.table(group_sizes.filter("n > 1").drop("n"))
    join_keys = [name for name in payloads.columns if name in members.columns]
    enriched_members = scratch.table(
        lookup_join(members, groups, ["group"]).join(payloads, join_keys)
    )

    block_indices = when(
        col("node") == col("pivot"), _all_block_indices("blocks")
    ).otherwise(array(_hash_block_index("blocks")))
    tiles = enriched_members.withColumn("block", explode(block_indices)).withColumn(
        "tile", xxhash64("group", "block")
    )
    links = scratch.table(
        _connect_within_tiles(
            tiles.withColumns({"side": col("node"), "root": col("node")}), comparison
        )
    )

    unfinished = None
    if n_large_groups := groups.filter("blocks > 1").count():
        large_group_members = enriched_members.filter("blocks > 1").join(
            broadcast_if_small(links), ["group", "node"], "left"
        )
        large_group_members = scratch.table(
            large_group_members.withColumn("root", coalesce("root", "node"))
        )
        unmatched_counts = (
            large_group_members.filter("root != pivot")
            .groupBy("group")
            .agg(n_blocks.alias("stray_blocks"))
        )
        unmatched_counts = scratch.table(
            unmatched_counts.coalesce(
                math.ceil(n_large_groups / _LARGE_GROUPS_PER_FILE)
            )
        )
        is_over_limit = col("stray_blocks") > max_stray_blocks
        any_within_limit, any_over_limit = unmatched_counts.agg(
            bool_or(~is_over_limit), bool_or(is_over_limit)
        ).first()
        if any_within_limit:
            tiles = _build_unmatched_tiles(
                lookup_join(
                    large_group_members,
                    unmatched_counts.filter(~is_over_limit),
                    ["group"],
                )
            )
            links = links.union(_connect_within_tiles(tiles, comparison))
        if any_over_limit:
            unfinished = lookup_join(
                large_group_members.select("group", "node"),
                unmatched_counts.filter(is_over_limit),
                ["group"],
            ).select("node")
    return LinkResult(
        links.select(col("node").alias("source"), col("root").alias("target")),
        unfinished,
    )


def _build_unmatched_tiles(large_group_members: DataFrame) -> DataFrame:
    """Build one tile per pair of an unmatched block (side 0) and a block of the full group (side 1)."""

    def assign_tile(side: int, unmatched_block: Column, block: Column) -> Column:
        return struct(
            xxhash64("group", unmatched_block, block).alias("tile"),
            lit(side).alias("side"),
        )

    unmatched_tiles = transform(
        _all_block_indices("blocks"),
        lambda block: assign_tile(0, _hash_block_index("stray_blocks"), block),
    )
    member_tiles = transform(
        _all_block_indices("stray_blocks"),
        lambda block: assign_tile(1, block, _hash_block_index("blocks")),
    )
    assignments = when(col("root") == col("pivot"), member_tiles).otherwise(
        concat(unmatched_tiles, member_tiles)
    )
    return large_group_members.select("*", inline(assignments))


def _all_block_indices(block_count_col: str) -> Column:
    return sequence(lit(0), col(block_count_col) - 1)


def _hash_block_index(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), block_count_col)


def _connect_within_tiles(
    tiles: DataFrame, comparison: PairPredicateFactory
) -> DataFrame:
    """Find connected components per tile and return ``(group, node, root)`` for members that get a lower root."""

    def connect(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "tile"):
            roots = batch["root"].to_numpy()
            new_roots = roots[_find_tile_roots(batch, comparison(batch))]
            links = pa.record_batch(
                {"group": batch["group"], "node": batch["node"], "root": new_roots}
            )
            yield links.filter(new_roots < roots)

    # Set the partition count explicitly, because Spark would size partitions by bytes rather than comparison cost.
    sorted_tiles = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile", "root")
    return sorted_tiles.mapInArrow(connect, "group long, node long, root long")


def _find_tile_roots(batch: pa.RecordBatch, is_match: PairPredicate) -> np.ndarray:
    """Return the index of the first row in each row's connected component within its tile.

    Each iteration compares rows a fixed offset apart, vectorised across all tiles.
    """
    tiles, sides, roots = (batch[name].to_numpy() for name in ("tile", "side", "root"))
    rows = np.arange(len(batch))
    tile_ends = np.searchsorted(tiles, tiles, "right")
    is_component_start = np.append(
        True, (tiles[1:] != tiles[:-1]) | (roots[1:] != roots[:-1])
    )
    root_indices = np.maximum.accumulate(np.where(is_component_start, rows, 0))
    for offset in count(1):
        rows = rows[rows + offset < tile_ends[rows]]
        if not len(rows):
            return root_indices
        left = rows[
            (root_indices[rows] != root_indices[rows + offset])
            & (sides[rows] != sides[rows + offset])
        ]
        if len(left):
            left = left[is_match(left, left + offset)]
            root_indices = merge_roots(root_indices, left, left + offset)
