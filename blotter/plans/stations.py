"""Spatial analysis of incidents relative to police stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from blotter.functions.geo import (
    CENTRE_POINT,
    ROW_POINT,
    distance_km,
    is_located,
    ring_density,
    ring_index,
)
from blotter.operators.grouping import total, weighted_mean
from blotter.operators.nearest import join_centres_within, with_nearest_centre
from blotter.plans.populations import count_incidents_by_point, select_index_offences
from blotter.sources.tables import read_tables
from blotter.workspace import ScratchSpace, checkpoint


def select_station_centres(stations: DataFrame) -> DataFrame:
    """Return the located stations in the input schema of the nearest-centre operators."""
    return (
        stations.filter(is_located())
        .select("station_id", *ROW_POINT)
        .toDF("centre_id", *CENTRE_POINT)
    )


def station_radial_density(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 5.0,
    ring_width_km: float = 0.5,
) -> DataFrame:
    """Compute index offence density by ring around each station; an offence counts for every station in range."""
    incidents, codes, stations = read_tables(
        spark, data_dir, "incidents", "offence_codes", "stations"
    )
    in_range = join_centres_within(
        select_index_offences(incidents, codes),
        select_station_centres(stations),
        radius_km,
    )
    ring = ring_index(col("distance_km"), ring_width_km).alias("ring_no")
    ring_counts = in_range.groupBy(col("centre_id").alias("station_id"), ring).agg(
        F.sum("weight").alias("n")
    )
    return ring_counts.select("*", ring_density(ring="ring_no", width_km=ring_width_km))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's nearest station and the distance to it; null if either side has no coordinates."""
    incidents, stations = read_tables(spark, data_dir, "incidents", "stations")
    assigned = with_nearest_centre(
        incidents.select("id", *ROW_POINT).distinct(), select_station_centres(stations)
    )
    return assigned.select(
        "id",
        col("centre_id").alias("station_id"),
        distance_km(CENTRE_POINT).alias("distance_km"),
    )


def relocate_stations(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Cluster incidents with k-means on the sphere, using the stations as the initial centres.

    Each iteration moves every centre to the mean of its nearest incidents; an empty cluster keeps its centre. ``n``
    is the cluster's incident count in the last iteration, and ``moved_km`` is its centre's distance from the station.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}.")
    incidents, stations = read_tables(spark, data_dir, "incidents", "stations")
    centres = select_station_centres(stations)
    with ScratchSpace(spark) as scratch:
        points = scratch.table(count_incidents_by_point(incidents))
        for _ in range(iterations):
            centres = _update_centres(
                points, centres.select("centre_id", *CENTRE_POINT)
            )
    return centres.join(stations, col("centre_id") == col("station_id")).select(
        "station_id",
        *(
            col(centre_axis).alias(axis)
            for centre_axis, axis in zip(CENTRE_POINT, ROW_POINT)
        ),
        "n",
        distance_km(CENTRE_POINT).alias("moved_km"),
    )


def _update_centres(points: DataFrame, centres: DataFrame) -> DataFrame:
    # Union in the centres with a null count so that empty clusters keep their previous position.
    members = with_nearest_centre(points, centres).unionByName(
        centres, allowMissingColumns=True
    )
    coordinates = [
        coalesce(weighted_mean(col(axis)), F.max(centre_axis)).alias(centre_axis)
        for axis, centre_axis in zip(ROW_POINT, CENTRE_POINT)
    ]
    updated_centres = checkpoint(
        members.groupBy("centre_id").agg(*coordinates, total("n").alias("n"))
    )
    return updated_centres.filter(isnotnull("centre_id"))
