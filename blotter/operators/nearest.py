"""Radius and nearest-neighbour joins between points and centres, without a cross join.

Points have ``latitude`` and ``longitude``. Centres have ``centre_id`` and a finite ``centre_latitude`` and
``centre_longitude``.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    expr,
    get,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
)

from blotter.functions.geo import (
    CENTRE_POINT,
    ROW_POINT,
    Point,
    chord_km,
    distance_km,
    is_located,
)
from blotter.operators.grid import (
    AXIS_COLUMNS,
    CELL_COLUMNS,
    TOLERANCE_KM,
    squared_length,
    with_cell,
    with_nearby_cells,
    with_position,
)
from blotter.operators.joins import lookup_join
from blotter.workspace import checkpoint

# Up to this many centres are compared in one expression; larger sets use the grid index.
MAX_INLINE_CENTRES = 64

_FIRST_SEARCH_KM = 0.25
_SEARCH_GROWTH = 4
# Well above the floating-point error of a squared distance anywhere on the globe.
_SCORE_TOLERANCE_KM2 = 1e-5
_CENTRE_TYPE = (
    "STRUCT<centre_id: BIGINT, centre_latitude: DOUBLE, centre_longitude: DOUBLE>"
)


def join_centres_within(
    points: DataFrame, centres: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point with valid coordinates to every centre closer than ``radius_km``, adding ``distance_km``."""
    chord = chord_km(radius_km)
    centre_axes = {axis: f"_centre{axis}" for axis in AXIS_COLUMNS}
    centre_cells = with_nearby_cells(
        with_position(centres, CENTRE_POINT), chord, chord
    ).withColumnsRenamed(centre_axes)
    squared_distance = squared_length(
        [col(axis) - col(centre_axis) for axis, centre_axis in centre_axes.items()]
    )
    return (
        lookup_join(
            with_cell(with_position(points.filter(is_located())), chord),
            centre_cells,
            CELL_COLUMNS,
        )
        .filter(squared_distance <= (chord + TOLERANCE_KM) ** 2)
        .select(
            *points.columns,
            *centres.columns,
            distance_km(CENTRE_POINT).alias("distance_km"),
        )
        .filter(col("distance_km") < radius_km)
    )


def with_nearest_centre(
    points: DataFrame, centres: DataFrame, max_inline: int = MAX_INLINE_CENTRES
) -> DataFrame:
    """Add the columns of each point's nearest centre, with no distance limit; ties go to the lowest ``centre_id``.

    The columns are null for points without valid coordinates, and for all points if ``centres`` is empty.
    """
    centre_rows = (
        with_position(centres, CENTRE_POINT)
        .orderBy("centre_id")
        .limit(max_inline + 1)
        .collect()
    )
    if len(centre_rows) <= max_inline:
        return _nearest_inline(points, centre_rows)
    return lookup_join(
        points, _nearest_on_grid(points, centres), ROW_POINT, "left"
    ).select(*points.columns, "centre_id", *CENTRE_POINT)


def _nearest_inline(points: DataFrame, centres: list[Row]) -> DataFrame:
    """Compare each point with all centres in one generated expression, with no join and no shuffle.

    Centres are ranked by a cheap distance score. If the best scores are within rounding tolerance, the tie is
    broken by exact distance and then id, as in ``_nearest_on_grid``.
    """

    def build_array(values: Iterable[str], element_type: str) -> Column:
        return expr(f"CAST(array({', '.join(values)}) AS ARRAY<{element_type}>)")

    # The squared distance to a centre minus the point's squared norm is linear in the point's coordinates.
    def build_score_sql(centre: Row) -> str:
        terms = [f"{-2 * centre[axis]!r}D * {axis}" for axis in AXIS_COLUMNS]
        return " + ".join(
            [*terms, f"{sum(centre[axis] ** 2 for axis in AXIS_COLUMNS)!r}D"]
        )

    def with_distance(site: Column) -> Column:
        return struct(
            distance_km(Point(*(site[name] for name in CENTRE_POINT))),
            site.alias("site"),
        )

    by_coords = {
        (centre.centre_latitude, centre.centre_longitude): centre
        for centre in reversed(centres)
    }
    sites = build_array(
        (f"struct({c.centre_id}L, {y!r}D, {x!r}D)" for (y, x), c in by_coords.items()),
        _CENTRE_TYPE,
    )
    best, others = col("_best"), col("_others")
    is_near_tie = (size(others) < len(by_coords) - 1) | (
        array_min(others) - best < _SCORE_TOLERANCE_KM2
    )
    best_site = get(sites, array_position("_scores", best).cast("int") - 1)
    nearest = when(
        is_near_tie, array_min(transform(sites, with_distance))["site"]
    ).otherwise(best_site)
    # Non-nullable coordinates avoid a null check in every term.
    positioned = with_position(points).withColumns(
        {axis: coalesce(axis, lit(0.0)) for axis in AXIS_COLUMNS}
    )
    scored = positioned.withColumn(
        "_scores", build_array(map(build_score_sql, by_coords.values()), "DOUBLE")
    )
    ranked = scored.withColumn("_best", array_min("_scores")).withColumn(
        "_others", array_remove("_scores", best)
    )
    return ranked.withColumn("_nearest", when(is_located(), nearest)).select(
        *points.columns, "_nearest.*"
    )


def _nearest_on_grid(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Find the nearest centre for each distinct position using an expanding-radius search."""
    sites = checkpoint(
        centres.groupBy(*CENTRE_POINT).agg(F.min("centre_id").alias("centre_id"))
    )
    unmatched = checkpoint(points.filter(is_located()).select(*ROW_POINT).distinct())
    nearest = min_by(
        struct("centre_id", *CENTRE_POINT), struct("distance_km", "centre_id")
    )
    matched_dfs, radius_km = [], _FIRST_SEARCH_KM
    while True:
        matches = (
            join_centres_within(unmatched, sites, radius_km)
            .groupBy(*ROW_POINT)
            .agg(nearest.alias("centre"))
        )
        matched_dfs.append(checkpoint(matches.select(*ROW_POINT, "centre.*")))
        unmatched = checkpoint(
            unmatched.join(matched_dfs[-1], list(ROW_POINT), "left_anti")
        )
        if unmatched.isEmpty():
            return reduce(DataFrame.unionByName, matched_dfs)
        radius_km *= _SEARCH_GROWTH
