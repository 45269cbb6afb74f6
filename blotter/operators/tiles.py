"""Neighbour counting within bounded space-time tiles, which keeps every comparison local to a task.

An event is a probe in its own cell and a candidate neighbour in every cell within its range, fewer than two on
average. An oversized cell is split into probe blocks and candidate blocks, and each probe/candidate block pair forms
a tile. Within a tile, an octree lets a probe count whole boxes inside its radius without visiting their points.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from blotter.operators.grid import (
    AXIS_COLUMNS,
    CELL_COLUMNS,
    squared_length,
    with_cell,
    with_nearby_cells,
)
from blotter.operators.grouping import rebatch_by_key
from blotter.operators.joins import lookup_join
from blotter.workspace import ScratchSpace

BLOCK_ROWS = 200_000

_SEARCH_RADII_PER_CELL = 8
_TIME_WINDOWS_PER_CELL = 4
# Comparisons per vectorised chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_OCTANTS = 8
_MIXED_LABEL = -1


class _OctreeLevel(NamedTuple):
    """One level of octree boxes, sorted by key. Below the root level, a key is ``parent_index * _OCTANTS + octant``."""

    keys: np.ndarray
    low: np.ndarray
    high: np.ndarray
    n: np.ndarray
    labels: np.ndarray


def count_neighbours_by_tile(
    events: DataFrame,
    radius: float,
    min_days: int,
    max_days: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the event rows with partial neighbour counts ``n`` by ``days_before`` and neighbour ``_label``.

    ``events`` must have ``kind``, ``day``, ``weight``, the ``AXIS_COLUMNS`` and a ``_label`` shared by all events with
    the same kind, day and position. An event with a null label has neighbours but is not counted as one.
    """
    event_schema = events.drop("_label").schema
    columns = event_schema.names

    def count_partition_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "_tile"):
            for row_indices, result_columns in _count_batch_neighbours(
                batch, radius, min_days, max_days
            ):
                yield pa.record_batch(
                    {name: batch[name].take(row_indices) for name in columns}
                    | result_columns
                )

    tiles = _assign_tiles(_assign_cells(events, radius, min_days, max_days), scratch)
    output_schema = StructType(
        [*event_schema, *StructType.fromDDL("_label long, days_before int, n long")]
    )
    return (
        tiles.repartition("_tile")
        .sortWithinPartitions("_tile")
        .mapInArrow(count_partition_neighbours, output_schema)
    )


def _assign_cells(
    events: DataFrame, radius: float, min_days: int, max_days: int
) -> DataFrame:
    """Replicate each event to every ``_cell`` where it is a probe (``_asks``) or a candidate (``_counts``)."""
    cell_size = radius * _SEARCH_RADII_PER_CELL
    period_days = _TIME_WINDOWS_PER_CELL * (max_days - min_days + 1)
    cell_key = xxhash64("kind", "_period", *CELL_COLUMNS)
    day = col("day")
    bucketed = with_cell(events.filter("kind IS NOT NULL"), cell_size).withColumn(
        "_period", floor(day / period_days)
    )
    periods = sequence(
        *(
            floor((day + days) / period_days)
            for days in (min(min_days, 0), max(max_days, 0))
        )
    )
    replicated = with_nearby_cells(
        bucketed.withColumn("_home", cell_key), cell_size, radius
    ).withColumn("_period", explode(periods))
    role_flags = (cell_key == col("_home")).alias("_asks"), isnotnull("_label").alias(
        "_counts"
    )
    return replicated.select(
        *events.columns, cell_key.alias("_cell"), *role_flags
    ).filter("_asks OR _counts")


def _assign_tiles(cell_events: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Replace ``_cell`` with a salted ``_tile`` key.

    A cell's tiles form a grid, in which each event is a probe along one row and a candidate along one column.
    """
    block_counts = (
        ceil(count_if(role) / BLOCK_ROWS).alias(f"{role}_blocks")
        for role in ("_asks", "_counts")
    )
    oversized_cells = scratch.table(
        cell_events.groupBy("_cell")
        .agg(*block_counts)
        .filter("_asks_blocks > 1 OR _counts_blocks > 1")
    )
    is_probe = col("_asks")
    is_candidate = col("_counts")
    tile_index = col("_part")
    height = greatest("_asks_blocks", lit(1))
    width = greatest("_counts_blocks", lit(1))
    row_start = pmod("_lot", height) * width
    column = pmod("_lot", width)
    row_tiles = sequence(row_start, row_start + width - 1)
    column_tiles = sequence(column, height * width - 1, width)
    tile_indices = (
        when(~is_candidate, row_tiles)
        .when(~is_probe, column_tiles)
        .otherwise(array_union(row_tiles, column_tiles))
    )
    salted = lookup_join(cell_events, oversized_cells, ["_cell"], "left").withColumn(
        "_lot", xxhash64(*cell_events.columns)
    )
    return salted.withColumn("_part", explode(tile_indices)).select(
        *cell_events.drop("_cell", "_asks", "_counts").columns,
        (is_probe & (tile_index - tile_index % width == row_start)).alias("_asks"),
        (is_candidate & (tile_index % width == column)).alias("_counts"),
        xxhash64("_cell", tile_index).alias("_tile"),
    )


def _count_batch_neighbours(
    batch: pa.RecordBatch, radius: float, min_days: int, max_days: int
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield row indices and their neighbour count columns for a batch of complete tiles."""
    probe_rows, candidate_rows = (
        np.flatnonzero(batch[role].to_numpy(zero_copy_only=False))
        for role in ("_asks", "_counts")
    )
    if not len(candidate_rows):
        return
    points = np.array([batch[axis].to_numpy() for axis in AXIS_COLUMNS])
    tiles, days, weights = (
        batch[name].to_numpy().astype(np.int64) for name in ("_tile", "day", "weight")
    )
    kinds = batch["kind"].dictionary_encode()
    unique_days, day_ranks = np.unique(days, return_inverse=True)
    labels, label_ranks = np.unique(
        batch["_label"].take(candidate_rows).to_numpy().astype(np.int64),
        return_inverse=True,
    )
    # Root boxes are keyed by (tile, kind, day), so the roots that a probe must search are contiguous.
    group_ids = (
        np.unique(tiles, return_inverse=True)[1] * len(kinds.dictionary)
        + kinds.indices.to_numpy()
    )
    key_offsets = group_ids * len(unique_days)
    levels = _build_octree(
        (key_offsets + day_ranks)[candidate_rows],
        points[:, candidate_rows],
        weights[candidate_rows],
        label_ranks,
    )
    starts, stops = (
        np.searchsorted(
            levels[0].keys,
            key_offsets[probe_rows]
            + np.searchsorted(unique_days, days[probe_rows] - lag),
        )
        for lag in (max_days, min_days - 1)
    )
    for row_indices, roots in _expand_ranges(probe_rows, starts, stops):
        matches = _query_octree(
            levels,
            points.take(row_indices, axis=1),
            np.arange(len(row_indices)),
            roots,
            radius,
        )
        partial_sums = [
            _sum_by_sorted_key(probes * len(labels) + ranks, n)
            for probes, ranks, n in matches
        ]
        keys, n = map(np.concatenate, zip(*partial_sums))
        order = np.argsort(keys, kind="stable")
        keys, n = _sum_by_sorted_key(keys[order], n[order])
        probes, ranks = np.divmod(keys, len(labels))
        days_before = (
            days[row_indices] - unique_days[levels[0].keys[roots] % len(unique_days)]
        )
        yield row_indices[probes], {
            "_label": labels[ranks],
            "days_before": days_before[probes].astype(np.int32),
            "n": n,
        }


def _build_octree(
    keys: np.ndarray, points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> list[_OctreeLevel]:
    """Build an octree with one tight root box per key, bisecting long sides until each leaf is a single position."""
    levels, order = [], np.argsort(keys)
    while len(order):
        keys, points, weights, labels = (
            keys[order],
            points.take(order, axis=1),
            weights[order],
            labels[order],
        )
        is_first = np.diff(keys, prepend=-1) != 0
        starts, box_indices = np.flatnonzero(is_first), np.cumsum(is_first) - 1
        low, high = (
            ufunc.reduceat(points, starts, axis=1) for ufunc in (np.minimum, np.maximum)
        )
        min_label, max_label = (
            ufunc.reduceat(labels, starts) for ufunc in (np.minimum, np.maximum)
        )
        n = np.add.reduceat(weights, starts)
        levels.append(
            _OctreeLevel(
                keys[starts],
                low,
                high,
                n,
                np.where(min_label == max_label, min_label, _MIXED_LABEL),
            )
        )

        low = low.take(box_indices, axis=1)
        high = high.take(box_indices, axis=1)
        longest_side = (high - low).max(axis=0)
        x_bit, y_bit, z_bit = (points - low > high - points) & (
            2 * (high - low) >= longest_side
        )
        keys = box_indices * _OCTANTS + x_bit + 2 * y_bit + 4 * z_bit
        split_indices = np.flatnonzero(longest_side > 0)
        order = split_indices[np.argsort(keys[split_indices])]
    return levels


def _query_octree(
    levels: list[_OctreeLevel],
    points: np.ndarray,
    probes: np.ndarray,
    boxes: np.ndarray,
    radius: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(probes, labels, n)`` for the largest single-label subtrees of ``boxes[i]`` in range of ``probes[i]``."""
    level, *deeper_levels = levels
    centres = points.take(probes, axis=1)
    labels = level.labels[boxes]
    gaps = level.low.take(boxes, axis=1) - centres, centres - level.high.take(
        boxes, axis=1
    )
    is_resolved = (squared_length(np.minimum(*gaps)) <= radius**2) & (
        labels != _MIXED_LABEL
    )
    yield probes[is_resolved], labels[is_resolved], level.n[boxes[is_resolved]]

    unresolved = np.flatnonzero(
        (squared_length(np.maximum(np.maximum(*gaps), 0)) <= radius**2) & ~is_resolved
    )
    if len(unresolved):
        starts, stops = (
            np.searchsorted(
                deeper_levels[0].keys, (boxes[unresolved] + offset) * _OCTANTS
            )
            for offset in (0, 1)
        )
        for child_probes, child_boxes in _expand_ranges(
            probes[unresolved], starts, stops
        ):
            yield from _query_octree(
                deeper_levels, points, child_probes, child_boxes, radius
            )


def _expand_ranges(
    ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each ID with every index in its ``[start, stop)`` range, in chunks of about ``_CHUNK_SIZE`` pairs."""
    lengths = stops - starts
    end_offsets = np.cumsum(lengths)
    for chunk in np.split(
        np.arange(len(ids)), np.flatnonzero(np.diff(end_offsets // _CHUNK_SIZE)) + 1
    ):
        if len(indices := np.repeat(chunk, lengths[chunk])):
            yield ids[indices], stops[indices] - end_offsets[indices] + np.arange(
                end_offsets[chunk[-1]] - len(indices), end_offsets[chunk[-1]]
            )


def _sum_by_sorted_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(values, starts)
