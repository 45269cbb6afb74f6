"""Heat map and hotspot jobs on a square grid in local planar coordinates."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    negative,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    year,
)

from blotter.functions.geo import KM_PER_FOOT
from blotter.operators.components import connected_components
from blotter.operators.grouping import count_by, total
from blotter.operators.joins import lookup_join
from blotter.operators.ordering import number_rows
from blotter.plans.populations import get_index_weights, select_plane_points
from blotter.sources.tables import read_table, read_tables
from blotter.workspace import checkpoint

# Adjacency is symmetric, so four of the eight neighbour offsets are enough to generate every edge.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def grid_cell(side_ft: int) -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` grid index columns for a point's ``x`` and ``y``."""
    return [
        floor(col(axis) / side_ft).cast("int").alias(f"cell_{axis}") for axis in "xy"
    ]


def kernel_density_grid(
    spark: SparkSession, data_dir: str, side_ft: int = 500, bandwidth_ft: int = 1000
) -> DataFrame:
    """Compute the quartic kernel density estimate at every cell centre near an incident, for use in a heat map.

    Each point's contributions to the cells within the bandwidth are summed map-side, so only cell totals are shuffled.
    """
    point_cells = select_plane_points(read_table(spark, data_dir, "incidents"))
    steps = sequence(lit(1), lit(math.ceil(2 * bandwidth_ft / side_ft)))
    squared_distance = lit(0)
    for axis in "xy":
        base_cell = floor((col(axis) - (side_ft / 2 + bandwidth_ft)) / side_ft).cast(
            "int"
        )
        point_cells = point_cells.withColumn("step", explode(steps)).withColumn(
            f"cell_{axis}", base_cell + col("step")
        )
        offset = (col(f"cell_{axis}") + 0.5) * side_ft - col(axis)
        squared_distance += offset * offset
    kernel_term = 1 - squared_distance / bandwidth_ft**2
    peak_per_km2 = 3 / (math.pi * (bandwidth_ft * KM_PER_FOOT) ** 2)
    return (
        point_cells.filter(squared_distance < bandwidth_ft**2)
        .groupBy("cell_x", "cell_y")
        .agg(
            count("*").alias("n_near"),
            (F.sum(kernel_term * kernel_term) * peak_per_km2).alias("density_per_km2"),
        )
    )


def hotspot_clusters(
    spark: SparkSession, data_dir: str, side_ft: int = 1000
) -> DataFrame:
    """Cluster adjacent dense grid cells, including diagonal neighbours, into hotspots using connected components.

    A cell is dense if its incident count is at least the mean of the non-empty cells. Each dense cell is returned
    with its hotspot's peak cell, cell count and incident count.
    """
    cells = checkpoint(
        count_by(
            select_plane_points(read_table(spark, data_dir, "incidents")),
            *grid_cell(side_ft),
        )
    )
    n_points, n_cells = cells.agg(total("n"), count("*")).first()
    dense_cells = cells.filter(col("n") >= -(-n_points // max(n_cells, 1))).withColumn(
        "vertex", _encode_cell_id(0, 0)
    )

    neighbour_id = explode(
        array(*(_encode_cell_id(*offset) for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    edges = dense_cells.select(
        col("vertex").alias("source"), neighbour_id.alias("target")
    ).join(dense_cells.select(col("vertex").alias("target")), "target", "left_semi")
    labelled = dense_cells.join(connected_components(edges), "vertex", "left")
    members = checkpoint(
        labelled.select(
            *cells.columns, coalesce("component", "vertex").alias("hotspot")
        )
    )

    peak_cell = F.min(struct(negative("n"), "cell_x", "cell_y"))
    hotspots = members.groupBy("hotspot").agg(
        peak_cell["cell_x"].alias("peak_x"),
        peak_cell["cell_y"].alias("peak_y"),
        count("*").alias("hotspot_cells"),
        F.sum("n").alias("hotspot_n"),
    )
    return lookup_join(members, hotspots, ["hotspot"]).drop("hotspot")


def _encode_cell_id(dx: int, dy: int) -> Column:
    """Encode the cell at offset ``(dx, dy)`` from the row's cell as a 64-bit integer id."""
    return (col("cell_x").cast("long") + dx) * (1 << 32) + col("cell_y") + dy


def hotspot_significance(
    spark: SparkSession, data_dir: str, side_ft: int = 1000, z_threshold: float = 3.0
) -> DataFrame:
    """Score each non-empty cell's neighbourhood against the whole city and classify area and address hotspots.

    ``z_score`` is the Getis-Ord Gi* statistic, which one high-count address raises for all nine cells around it.
    ``area_z_score`` is the same statistic after capping each cell's count at the maximum of its neighbours, which
    removes isolated spikes but preserves broad clusters. ``hot`` is ``area`` if that score reaches ``z_threshold``,
    ``address`` if only ``z_score`` does, and null otherwise.

    The study area is the non-empty cells, so water and farmland do not count as low-crime areas. A score is null if
    the counts have zero variance or the neighbourhood covers every cell.
    """
    cells = count_by(
        select_plane_points(read_table(spark, data_dir, "incidents")),
        *grid_cell(side_ft),
    )
    max_neighbour_count = coalesce(F.max(when(~col("is_own"), col("n"))), lit(1))
    cells = checkpoint(
        _aggregate_neighbourhoods(cells, max_neighbour_count.alias("cap")).withColumn(
            "level", least("n", "cap")
        )
    )
    moments = [
        struct(avg(name), stddev_pop(name)).alias(name) for name in ("n", "level")
    ]
    city_stats = cells.agg(count("*").alias("cells"), *moments).first()
    sums = [F.sum(name).alias(f"{name}_around") for name in ("n", "level")]
    neighbourhoods = _aggregate_neighbourhoods(
        cells, count("*").alias("cells_around"), *sums
    )

    def compute_getis_ord(name: str) -> Column:
        size, (mean, stddev) = col("cells_around"), city_stats[name]
        std_error = (
            sqrt(
                try_divide(size * (city_stats.cells - size), lit(city_stats.cells - 1))
            )
            * stddev
        )
        return try_divide(col(f"{name}_around") - size * mean, std_error)

    scored = neighbourhoods.withColumns(
        {"z_score": compute_getis_ord("n"), "area_z_score": compute_getis_ord("level")}
    )
    hotspot_type = when(col("area_z_score") >= z_threshold, "area").when(
        col("z_score") >= z_threshold, "address"
    )
    return scored.withColumn("hot", hotspot_type).drop("level_around")


def _aggregate_neighbourhoods(cells: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each cell with its ``n`` and aggregates over its 3x3 neighbourhood, where ``is_own`` marks the centre."""
    offsets = sequence(lit(-1), lit(1))
    shifted_coords = {"cell_x": expr("cell_x + east"), "cell_y": expr("cell_y + north")}
    return (
        cells.withColumn("east", explode(offsets))
        .withColumn("north", explode(offsets))
        .withColumns({**shifted_coords, "is_own": expr("east = 0 AND north = 0")})
        .groupBy("cell_x", "cell_y")
        .agg(F.max(when(col("is_own"), col("n"))).alias("n"), *aggregates)
        .filter(isnotnull("n"))
    )


def hotspot_backtest(
    spark: SparkSession,
    data_dir: str,
    area_percents: Sequence[int] = (1, 5, 10),
    side_ft: int = 1000,
) -> DataFrame:
    """Count each year's index offences that fall in the previous year's highest-count cells.

    This tests whether patrolling last year's hotspots would have been effective. ``area_percent`` is the patrol budget,
    as a percentage of the cells that ever had an index offence. ``accuracy_index`` is the hit rate divided by the share
    of cells patrolled, so 1 is no better than chance.
    """
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    dated_points = select_plane_points(
        incidents.filter(isnotnull("occurred_on")), "iucr", "occurred_on"
    )
    index_offences = lookup_join(
        dated_points, get_index_weights(codes), ["iucr"], "left_semi"
    )
    cells = checkpoint(
        count_by(
            index_offences,
            year("occurred_on").alias("calendar_year"),
            *grid_cell(side_ft),
        )
    )
    total_cells = cells.select("cell_x", "cell_y").distinct().count()

    prior_year_cells = cells.withColumn("calendar_year", col("calendar_year") + 1)
    ranked = number_rows(
        prior_year_cells, ["calendar_year", desc("n"), "cell_x", "cell_y"]
    ).drop("n")
    yearly_stats = ranked.groupBy("calendar_year").agg(
        F.min("row_no").alias("first_row_no")
    )
    yearly_stats = yearly_stats.join(
        cells.groupBy("calendar_year").agg(F.sum("n").alias("n_offences")),
        "calendar_year",
    )
    patrolled_cells = (
        lookup_join(ranked, checkpoint(yearly_stats), ["calendar_year"])
        .withColumn("area_percent", explode(lit(list(area_percents))))
        .filter(
            (col("row_no") - col("first_row_no")) * 100
            < col("area_percent").cast("long") * total_cells
        )
    )
    hit_counts = (
        patrolled_cells.join(cells, ["calendar_year", "cell_x", "cell_y"], "left")
        .groupBy("calendar_year", "area_percent", "n_offences")
        .agg(count("*").alias("n_cells"), total("n").alias("n_caught"))
    )
    hit_rate = col("n_caught") / col("n_offences")
    return hit_counts.withColumns(
        {
            "hit_rate": hit_rate,
            "accuracy_index": hit_rate * total_cells / col("n_cells"),
        }
    )
