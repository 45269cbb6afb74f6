"""Exact spatiotemporal neighbour search that never materialises event pairs.

Events of the same kind and day are aggregated into small bounding boxes. Each event is compared with the nearby
boxes, whose number is bounded by geometry rather than event density. A box fully inside the radius contributes its
count, and a box fully outside is pruned. Only boxes that cross the search boundary are split and checked again.
Any number of events at the same coordinates form a zero-extent box, which is never split.

When run as joins, these comparisons write more rows per event as density grows. ``tally`` therefore runs them
locally within tasks and uses joins only for the few hot patches.
"""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from blotter.functions.geo import ROW_POINT, chord_km
from blotter.operators.grid import (
    AXIS_COLUMNS,
    CELL_COLUMNS,
    squared_length,
    with_cell,
    with_nearby_cells,
    with_position,
)
from blotter.operators.joins import lookup_join
from blotter.operators.tiles import count_neighbours_by_tile
from blotter.workspace import ScratchSpace, checkpoint

# A patch is hot if its row count times the number of days in the search window exceeds this threshold.
CROWD_ROWS = 8192

_LOW, _HIGH, _PART = (
    [f"_{name}{axis}" for axis in AXIS_COLUMNS] for name in ("low", "high", "part")
)
# Grouping key of a box. A patch is a top-level box, so it has no parent.
_BOX_KEY_COLUMNS = [*_PART, "_parent", "_box_day", "kind"]
_NO_PARENT = -1
# Columns needed to split a box.
_BOUNDS_COLUMNS = [*_BOX_KEY_COLUMNS, *_LOW, "_extent", "_box", "other_patch"]

# A power of two, so that patches nest in search cells without rounding error.
_PATCHES_PER_CELL = 8
_DIVISIONS = 6


class NeighbourSearch:
    """Finds events of the same kind within ``radius_km`` of each event and within a lookback window of days.

    ``events`` must have a ``kind``, an integer ``day``, a finite ``latitude`` and ``longitude``, and a ``weight``
    giving the number of events each row represents. Top-level boxes, called patches, are small enough that all their
    events are within the radius of each other. Results are backed by ``scratch`` and valid only for its lifetime.
    """

    def __init__(self, events: DataFrame, radius_km: float, scratch: ScratchSpace):
        if radius_km <= 0:
            raise ValueError(f"radius_km must be positive, not {radius_km}.")
        self._scratch = scratch
        self._reach = chord_km(radius_km)
        self._patch_side = self._reach / 2
        self.events = scratch.table(with_position(events).drop(*ROW_POINT))
        self._members = self._with_address(self.events)

    def events_by_patch(self) -> DataFrame:
        """Return the events with their patch ID in a ``patch`` column."""
        patch_ids = self._patches.select(*_BOX_KEY_COLUMNS, col("_box").alias("patch"))
        events_with_patch = lookup_join(
            self._members, patch_ids, _BOX_KEY_COLUMNS
        ).select(*self.events.columns, "patch")
        return self._scratch.table(events_with_patch)

    def tally(
        self, events: DataFrame, min_days: int, max_days: int, *, by_patch: bool = False
    ) -> DataFrame:
        """Compute ``neighbours`` for all of this search's ``events``, with a shuffle size independent of density.

        With ``by_patch``, pass the output of ``events_by_patch``. Otherwise the result has no ``other_patch`` column
        and counts add up across patches.
        """
        members = self._with_address(events).withColumn(
            "_address", xxhash64(*_BOX_KEY_COLUMNS)
        )
        patch_sizes = members.groupBy("_address").agg(count("*").alias("_rows"))
        hot_keys = self._scratch.table(
            patch_sizes.filter(
                col("_rows") > max(CROWD_ROWS // (max_days - min_days + 1), 1)
            )
        )
        members = lookup_join(members, hot_keys, ["_address"], "left")
        label = when(isnull("_rows"), col("patch") if by_patch else lit(0)).alias(
            "_label"
        )
        counts = count_neighbours_by_tile(
            members.select(*events.columns, label),
            self._reach,
            min_days,
            max_days,
            self._scratch,
        )
        counts = counts.withColumnRenamed("_label", "other_patch")
        if not hot_keys.isEmpty():
            hot_members = members.filter("_rows > 0").withColumn(
                "other_patch", col("patch") if by_patch else lit(0)
            )
            hot_patches = self._scratch.table(
                _summarise_boxes(hot_members, "other_patch")
            )
            counts = counts.unionByName(
                self.neighbours(events, min_days, max_days, hot_patches)
            )
        return counts if by_patch else counts.drop("other_patch")

    def neighbours(
        self,
        events: DataFrame,
        min_days: int,
        max_days: int,
        patches: DataFrame | None = None,
    ) -> DataFrame:
        """Return partial neighbour counts ``n`` by event, ``other_patch`` and ``days_before``.

        ``events`` must come from this search. Each neighbour between ``min_days`` and ``max_days`` earlier is counted
        in exactly one of the event's rows. If ``min_days`` is 0, an event counts as its own neighbour. All patches
        are searched unless ``patches`` specifies a subset.
        """
        probes, boxes = self._in_search_cells(
            events, self._patches if patches is None else patches, min_days, max_days
        )
        members = self._members
        join_keys = ["_search_cell", "kind"]
        level_results = []
        days_before = col("day") - col("_box_day")
        intersects, is_contained = _range_predicates(self._reach)
        while True:
            matches = lookup_join(probes, boxes, join_keys).filter(
                days_before.between(min_days, max_days) & intersects
            )
            match_columns = [
                days_before.alias("days_before"),
                "n",
                when(~is_contained, struct(*_BOUNDS_COLUMNS)).alias("_cut"),
            ]
            matches = self._scratch.table(
                matches.select(*events.columns, "other_patch", *match_columns)
            )
            level_results.append(matches.filter(isnull("_cut._box")).drop("_cut"))

            partial_matches = matches.filter(isnotnull("_cut._box"))
            if partial_matches.isEmpty():
                return reduce(DataFrame.unionByName, level_results)
            probes = partial_matches.select(
                *events.columns, col("_cut._box").alias("_parent")
            )
            # Checkpoint a level's members only when a deeper level needs them.
            members = _split_boxes(
                checkpoint(members) if len(level_results) > 1 else members,
                partial_matches.select("_cut.*").distinct(),
            )
            boxes = self._scratch.table(_summarise_boxes(members, "other_patch"))
            join_keys = ["_parent", "kind"]

    @cached_property
    def _patches(self) -> DataFrame:
        return self._scratch.table(_summarise_boxes(self._members)).withColumn(
            "other_patch", col("_box")
        )

    def _with_address(self, events: DataFrame) -> DataFrame:
        grid_indices = {
            part: floor(col(axis) / self._patch_side)
            for part, axis in zip(_PART, AXIS_COLUMNS)
        }
        return events.withColumns(
            {**grid_indices, "_box_day": col("day"), "_parent": lit(_NO_PARENT)}
        )

    def _in_search_cells(
        self, events: DataFrame, patches: DataFrame, min_days: int, max_days: int
    ) -> tuple[DataFrame, DataFrame]:
        """Replicate each event to every space-time cell in its search range, and assign each patch to one cell."""
        cell_size = self._patch_side * _PATCHES_PER_CELL
        period_days = 2 * (max_days - min_days + 1)
        periods = sequence(
            *(floor((col("day") - days) / period_days) for days in (max_days, min_days))
        )
        probes = with_nearby_cells(events, cell_size, self._reach).withColumn(
            "_period", explode(periods)
        )
        patches = with_cell(patches, cell_size, _LOW).withColumn(
            "_period", floor(col("_box_day") / period_days)
        )
        # One hash sorts much faster than five columns. Collisions only add candidates that the exact filters reject.
        search_cell = xxhash64("kind", "_period", *CELL_COLUMNS)
        return probes.withColumn("_search_cell", search_cell), patches.withColumn(
            "_search_cell", search_cell
        )


def _range_predicates(radius: float) -> tuple[Column, Column]:
    """Return predicates for whether a box is at least partly, and entirely, within ``radius`` of the row's event."""
    gaps = [
        (col(low) - col(axis), col(axis) - col(high))
        for axis, low, high in zip(AXIS_COLUMNS, _LOW, _HIGH)
    ]
    min_distance_sq = squared_length([greatest(*gap, lit(0.0)) for gap in gaps])
    max_distance_sq = squared_length([least(*gap) for gap in gaps])
    return min_distance_sq <= radius**2, max_distance_sq <= radius**2


def _summarise_boxes(members: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per box with its ID, event count ``n``, tight bounds and longest side length.

    The IDs are stable only after the result is materialised.
    """
    boxes = members.groupBy(*_BOX_KEY_COLUMNS, *extra_keys).agg(
        F.sum("weight").alias("n"),
        *(F.min(axis).alias(low) for axis, low in zip(AXIS_COLUMNS, _LOW)),
        *(F.max(axis).alias(high) for axis, high in zip(AXIS_COLUMNS, _HIGH)),
    )
    extent = greatest(*(col(high) - col(low) for low, high in zip(_LOW, _HIGH)))
    return boxes.withColumns({"_extent": extent, "_box": monotonically_increasing_id()})


def _split_boxes(members: DataFrame, bounds: DataFrame) -> DataFrame:
    """Assign each member of the boxes in ``bounds`` to a child box. ``bounds`` must have the ``_BOUNDS_COLUMNS``."""
    child_indices = [
        floor((col(axis) - col(low)) / col("_extent") * _DIVISIONS).alias(part)
        for axis, low, part in zip(AXIS_COLUMNS, _LOW, _PART)
    ]
    members_with_bounds = lookup_join(
        members.select(*_BOX_KEY_COLUMNS, *AXIS_COLUMNS, "weight"),
        bounds,
        _BOX_KEY_COLUMNS,
    )
    inherited_columns = ["_box_day", "kind", "other_patch", *AXIS_COLUMNS, "weight"]
    return members_with_bounds.select(
        *child_indices, col("_box").alias("_parent"), *inherited_columns
    )
