"""Jobs that compute incident centroids, geometric medians, centroid drift and spatial dispersion."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    atan2,
    avg,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    sqrt,
    struct,
    trunc,
    when,
)

from blotter.functions.geo import ROW_POINT, Point, distance_km, is_located
from blotter.functions.planar import geometric_median
from blotter.functions.text import MAP_SEARCH_PREFIX, map_url, point_label
from blotter.operators.grouping import count_by, total, weighted_mean
from blotter.operators.joins import lookup_join
from blotter.operators.ordering import exact_percentiles, top_rows
from blotter.plans.populations import (
    centroid,
    count_incidents_by_point,
    compute_centroid,
    select_plane_points,
)
from blotter.sources.tables import read_table, table_from_rows
from blotter.sources.text_files import write_lines
from blotter.workspace import ScratchSpace, checkpoint, new_folder

CONTAINMENT_PERCENTS = {"r50_km": 50, "r90_km": 90, "r99_km": 99}

# These three settings only affect performance.
_DISTANCE_BIN_KM = 0.05
_PERCENTILE_BIN_KM = 0.25
_FILTERS_PER_MATERIALIZATION = 4

# Polar grid used to summarise a district for its geometric median. Aggregating over a sector of this angle
# underestimates the distance from the grid origin by less than 0.002%, well within the tolerance.
MEDIAN_TOLERANCE = 5e-5
_SECTORS = 512
_RINGS_PER_E_FOLD = 3
_MAX_MEDIAN_PASSES = 40
_MEDIAN_ESTIMATE_SCHEMA = (
    "district string, centre_x double, centre_y double, "
    "n bigint, mean_distance_ft double, next_x double, next_y double, bound double"
)


def incident_centroid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    map_prefix: str = MAP_SEARCH_PREFIX,
) -> DataFrame:
    """Return the centroid of all geocoded incidents, and write it out as a text label and a map link."""
    centroid_df = checkpoint(centroid(read_table(spark, data_dir, "incidents")))
    lines = explode(array(point_label(), map_url(map_prefix)))
    write_lines(
        centroid_df.filter(col("n") > 0),
        lines,
        output_dir or new_folder(spark, "centroid"),
    )
    return centroid_df


def centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar month's centroid and its distance from the previous month's centroid, if any."""
    incidents = read_table(spark, data_dir, "incidents").filter(
        is_located() & isnotnull("occurred_on")
    )
    monthly = checkpoint(
        incidents.groupBy(trunc("occurred_on", "month").alias("month_start")).agg(
            count("*").alias("n"), *(avg(axis).alias(axis) for axis in ROW_POINT)
        )
    )
    previous = monthly.select(
        add_months("month_start", 1).alias("month_start"),
        struct(*ROW_POINT).alias("before"),
    )
    shift = distance_km(Point("before.latitude", "before.longitude"))
    return monthly.join(previous, "month_start", "left").select(
        *monthly.columns, shift.alias("shift_km")
    )


def incident_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of all incidents, plus the bounding box and maximum centroid distance of geocoded ones."""
    incidents = read_table(spark, data_dir, "incidents")
    has_location = is_located()
    bounding_box = [
        agg_function(when(has_location, col(axis))).alias(f"{name}_{axis}")
        for axis in ROW_POINT
        for name, agg_function in (("min", F.min), ("max", F.max))
    ]
    return incidents.agg(
        F.min("occurred_on").alias("first_day"),
        F.max("occurred_on").alias("last_day"),
        *bounding_box,
        F.max(when(has_location, distance_km(compute_centroid(incidents)))).alias(
            "max_distance_km"
        ),
    )


def farthest_points(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` distinct positions farthest from the centroid, which are the most likely geocoding errors.

    The k outermost non-empty distance bins contain at least k positions, so only their rows are shuffled.
    """
    incidents = read_table(spark, data_dir, "incidents")
    distance = distance_km(compute_centroid(incidents))
    distance_bin = floor(distance / _DISTANCE_BIN_KM)
    bins = incidents.filter(is_located()).select(distance_bin.alias("bin")).distinct()
    min_bin = bins.orderBy(desc("bin")).limit(k).agg(F.min("bin")).scalar()
    points = count_incidents_by_point(
        incidents.filter(distance_bin >= min_bin)
    ).withColumn("distance_km", distance)
    return top_rows(points, [desc("distance_km"), *ROW_POINT], k)


def containment_radii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact radii around the overall centroid containing 50%, 90% and 99% of incidents per offence code."""
    incidents = read_table(spark, data_dir, "incidents")
    distances = incidents.filter(is_located()).select(
        "iucr", distance_km(compute_centroid(incidents)).alias("distance")
    )
    return exact_percentiles(
        distances, ["iucr"], "distance", CONTAINMENT_PERCENTS, _PERCENTILE_BIN_KM
    )


def trimmed_centroid(
    spark: SparkSession, data_dir: str, cutoff: float = 3.0, max_passes: int = 20
) -> DataFrame:
    """Compute a centroid that is robust to geocoding errors by iteratively removing outliers.

    Each pass computes the mean of the remaining points and drops those beyond ``cutoff`` times their root mean
    square distance from it, until none are dropped or ``max_passes`` is reached. Returns one row per pass; the
    first holds the untrimmed centroid.
    """
    with ScratchSpace(spark) as scratch:
        points = scratch.table(
            count_incidents_by_point(read_table(spark, data_dir, "incidents"))
        )
        passes = list(
            islice(_iter_trimming_passes(points, cutoff, scratch), max_passes)
        )
    schema = "round_no int, n bigint, latitude double, longitude double, rms_km double, n_dropped bigint"
    return table_from_rows(spark, passes, schema)


def _iter_trimming_passes(
    points: DataFrame, cutoff: float, scratch: ScratchSpace
) -> Iterator[tuple]:
    aggregates = [total("n"), *(weighted_mean(col(axis)) for axis in ROW_POINT)]
    pass_no, (n, *mean) = 1, points.agg(*aggregates).first()
    while n:
        distance = distance_km(Point(*mean))
        rms, max_distance = points.agg(
            sqrt(weighted_mean(distance * distance)), F.max(distance)
        ).first()
        if max_distance <= cutoff * rms:
            yield pass_no, n, *mean, rms, 0
            return
        points = points.filter(distance <= cutoff * rms)
        if pass_no % _FILTERS_PER_MATERIALIZATION == 0:
            points = scratch.table(points)
        n_remaining, *next_mean = points.agg(*aggregates).first()
        yield pass_no, n, *mean, rms, n - n_remaining
        pass_no = pass_no + 1
        n = n_remaining
        mean = next_mean


def median_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometric median of each district's incidents, which is more robust to outliers than the centroid.

    Each pass computes the exact mean distance from the current estimate and aggregates the district's points into
    a polar grid around it, whose size is independent of the point count. Aggregation can only reduce mean distances,
    so the grid's median gives both the next estimate and a lower bound on the optimum. A district converges when its
    mean distance is within 0.005% of that bound, which usually takes two or three passes.
    """
    points = select_plane_points(read_table(spark, data_dir, "incidents"), "district")
    with ScratchSpace(spark) as scratch:
        return _solve_geometric_medians(
            scratch.table(count_by(points, *points.columns))
        )


def _solve_geometric_medians(points: DataFrame) -> DataFrame:
    # Clamp the initial estimate so that it is exact when all points coincide, regardless of rounding in the sum.
    initial_centre = [
        greatest(F.min(axis), least(F.max(axis), weighted_mean(col(axis) * 1.0))).alias(
            f"centre_{axis}"
        )
        for axis in "xy"
    ]
    estimates = checkpoint(
        points.groupBy("district").agg(*initial_centre, lit(0.0).alias("bound"))
    )
    has_converged = col("mean_distance_ft") <= col("bound") * (1 + MEDIAN_TOLERANCE)
    medians = None
    for _ in range(_MAX_MEDIAN_PASSES):
        cells = _aggregate_polar_cells(
            lookup_join(points, estimates, ["district"], null_safe=True)
        )
        refined = checkpoint(
            cells.groupBy("district").applyInArrow(
                _refine_median_estimate, _MEDIAN_ESTIMATE_SCHEMA
            )
        )
        converged = refined.filter(has_converged).select(
            "district", "n", "centre_x", "centre_y", "mean_distance_ft"
        )
        medians = converged if medians is None else medians.unionByName(converged)
        estimates = refined.filter(~has_converged).selectExpr(
            "district", "next_x AS centre_x", "next_y AS centre_y", "bound"
        )
        if estimates.isEmpty():
            return medians
    raise RuntimeError(
        f"The median centres did not converge in {_MAX_MEDIAN_PASSES} passes."
    )


def _aggregate_polar_cells(points: DataFrame) -> DataFrame:
    dx = col("x") - col("centre_x")
    dy = col("y") - col("centre_y")
    distance = sqrt(dx * dx + dy * dy)
    sector = floor(atan2(dy, dx) * (_SECTORS / math.tau)).alias("sector")
    ring = floor(log(distance) * _RINGS_PER_E_FOLD).alias("ring")
    return points.groupBy(
        "district", "centre_x", "centre_y", "bound", sector, ring
    ).agg(
        weighted_mean(dx).alias("east"),
        weighted_mean(dy).alias("north"),
        weighted_mean(distance).alias("distance"),
        F.sum("n").alias("n"),
    )


def _refine_median_estimate(cells: pa.Table) -> pa.Table:
    estimate = cells.slice(0, 1).to_pylist()[0]
    weights = cells["n"].to_numpy()
    offsets = np.column_stack([cells["east"].to_numpy(), cells["north"].to_numpy()])
    step, lower_bound = geometric_median(offsets, weights, MEDIAN_TOLERANCE / 10)
    return pa.table(
        {
            "district": pa.array([estimate["district"]], pa.string()),
            "centre_x": [estimate["centre_x"]],
            "centre_y": [estimate["centre_y"]],
            "n": [int(weights.sum())],
            "mean_distance_ft": [
                np.average(cells["distance"].to_numpy(), weights=weights)
            ],
            "next_x": [estimate["centre_x"] + step[0]],
            "next_y": [estimate["centre_y"] + step[1]],
            "bound": [max(estimate["bound"], lower_bound)],
        }
    )
