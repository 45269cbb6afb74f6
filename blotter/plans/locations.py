"""Jobs that repair and label incident locations and compute their convex hulls."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from blotter.functions.geo import ROW_POINT, Point, distance_km, is_located
from blotter.functions.geohash import GeohashEncoder
from blotter.functions.planar import Corner, convex_hull, polygon_area
from blotter.functions.text import MAP_SEARCH_PREFIX, map_url, point_label
from blotter.operators.custom import Aggregator, aggregate_by_key, map_partitions
from blotter.operators.joins import lookup_join
from blotter.plans.populations import count_incidents_by_point, select_plane_points
from blotter.sources.tables import read_table, read_tables

BLOCK_MIDPOINT = Point("block_latitude", "block_longitude")

# Aggregation state: (point count, convex hull vertices).
Outline = tuple[int, list[Corner]]


def repair_locations(
    spark: SparkSession, data_dir: str, max_offset_km: float = 1.0
) -> DataFrame:
    """Replace coordinates that are missing, or implausibly far from the incident's block, with the block's midpoint.

    ``location_source`` is ``own``, ``block``, or ``none`` when neither has usable coordinates.
    """
    incidents, blocks = read_tables(spark, data_dir, "incidents", "street_blocks")
    midpoints = (
        blocks.filter(is_located())
        .withColumnsRenamed(dict(zip(ROW_POINT, BLOCK_MIDPOINT)))
        .drop("land_use")
    )
    joined = lookup_join(
        incidents.select("id", "block", *ROW_POINT), midpoints, ["block"], "left"
    )
    has_midpoint = isnotnull(BLOCK_MIDPOINT.latitude)
    is_plausible = is_located() & (
        ~has_midpoint | (distance_km(BLOCK_MIDPOINT) <= max_offset_km)
    )
    location_source = (
        when(is_plausible, "own").when(has_midpoint, "block").otherwise("none")
    )
    use_original = col("location_source") == "own"
    coords = [
        when(use_original, col(coord_col)).otherwise(col(midpoint_col)).alias(coord_col)
        for coord_col, midpoint_col in zip(ROW_POINT, BLOCK_MIDPOINT)
    ]
    return (
        joined.withColumn("location_source", location_source)
        .select("id", *coords, "location_source")
        .distinct()
    )


def format_location(
    spark: SparkSession, data_dir: str, map_prefix: str = MAP_SEARCH_PREFIX
) -> DataFrame:
    """Return a text label, map search URL and incident count for each distinct incident location."""
    points = count_incidents_by_point(read_table(spark, data_dir, "incidents"))
    return points.select(
        point_label().alias("point_label"), map_url(map_prefix).alias("map_url"), "n"
    )


def geohash_incidents(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """Compute each incident's geohash, or null if its coordinates are missing or out of range."""
    coords = read_table(spark, data_dir, "incidents").select("id", *ROW_POINT)
    return map_partitions(
        coords,
        partial(GeohashEncoder, length),
        _tag_geohash,
        "id string, geohash string",
    )


def _tag_geohash(encoder: GeohashEncoder, batch: pa.RecordBatch) -> pa.RecordBatch:
    latitude, longitude = (
        batch[axis].to_numpy(zero_copy_only=False) for axis in ("latitude", "longitude")
    )
    return pa.record_batch(
        {"id": batch["id"], "geohash": encoder.encode(latitude, longitude)}
    )


def district_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the convex hull of each district's incidents and return its vertex count and area in square feet."""
    points = select_plane_points(read_table(spark, data_dir, "incidents"), "district")
    hull_aggregator = Aggregator(
        start=(0, []),
        step=_add_points,
        merge=_merge_outlines,
        finish=_summarise_outline,
    )
    return aggregate_by_key(
        points,
        ["district"],
        hull_aggregator,
        "n bigint, n_corners int, area_sq_ft double",
    )


def _add_points(outline: Outline, batch: pa.RecordBatch) -> Outline:
    vertices = convex_hull(
        np.column_stack([batch["x"].to_numpy(), batch["y"].to_numpy()])
    )
    return _merge_outlines(outline, (len(batch), vertices))


def _merge_outlines(left: Outline, right: Outline) -> Outline:
    return left[0] + right[0], convex_hull(
        np.array(left[1] + right[1], dtype=np.int64).reshape(-1, 2)
    )


def _summarise_outline(outline: Outline) -> dict:
    n_points, vertices = outline
    return {
        "n": n_points,
        "n_corners": len(vertices),
        "area_sq_ft": polygon_area(vertices),
    }
