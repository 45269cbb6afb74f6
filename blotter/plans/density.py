"""Compute offence density as a function of distance from a centre point."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    var_pop,
    when,
    year,
    zeroifnull,
)

from blotter.functions.geo import (
    CENTRE_POINT,
    CITY_CENTRE,
    EARTH_RADIUS_KM,
    ROW_POINT,
    Point,
    distance_km,
    is_located,
    ring_area_km2,
    ring_density,
    ring_index,
)
from blotter.functions.text import format_density_line
from blotter.operators.joins import lookup_join
from blotter.plans.populations import (
    get_code_weights,
    compute_centroid,
    select_index_offences,
)
from blotter.sources.tables import read_table, read_tables, table_from_rows
from blotter.sources.text_files import write_lines
from blotter.workspace import checkpoint, new_folder


class DistanceBand(NamedTuple):
    """A named half-open distance interval ``[from_km, to_km)``."""

    name: str
    from_km: int
    to_km: int


DEFAULT_BANDS = (
    DistanceBand("core", 0, 2),
    DistanceBand("inner", 2, 5),
    DistanceBand("middle", 5, 10),
    DistanceBand("outer", 10, 20),
    DistanceBand("fringe", 20, 50),
    DistanceBand("remote", 50, 100),
)
OUTERMOST_RING = math.floor(math.pi * EARTH_RADIUS_KM)
STUDY_AREA_KM = 30
MIN_RINGS_TO_FIT = 3


def ring_counts(
    points: DataFrame,
    centre: Point,
    *keys: str,
    ring_width_km: float = 1.0,
    earth_radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Sum the ``weight`` of geolocated points as ``n``, by ``keys`` and non-empty ring around the centre."""
    if not (ring_width_km > 0 and earth_radius_km > 0):
        raise ValueError(
            f"The ring width and the radius must be positive, not {ring_width_km} and {earth_radius_km}."
        )
    binned = points.withColumn(
        "ring_km",
        ring_index(distance_km(centre, radius_km=earth_radius_km), ring_width_km),
    )
    return binned.groupBy(*keys, "ring_km").agg(F.sum("weight").alias("n"))


def compute_index_density(
    incidents: DataFrame,
    codes: DataFrame,
    centre: Point,
    ring_width_km: float = 1.0,
    earth_radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Return ``(ring_km, n, density_per_km2)`` for index offences. ``incidents`` may be a streaming DataFrame."""
    offences = select_index_offences(incidents, codes)
    rings = ring_counts(
        offences, centre, ring_width_km=ring_width_km, earth_radius_km=earth_radius_km
    )
    return rings.select("*", ring_density(width_km=ring_width_km))


def radial_density(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    centre: Point | None = None,
    ring_width_km: float = 1.0,
    earth_radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Compute index offences per square kilometre in each 1 km ring around the centroid of all incidents.

    The centroid uses all geolocated incidents, but only index offences are counted. Passing a known ``centre``
    saves one of the two scans. The result is also written as ``(ring,density)`` lines, innermost ring first.
    With a custom ``ring_width_km``, ``ring_km`` is the ring index in units of that width. Set ``earth_radius_km``
    for a city at another latitude.
    """
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    rings = compute_index_density(
        incidents,
        codes,
        centre or compute_centroid(incidents),
        ring_width_km,
        earth_radius_km,
    )
    density = checkpoint(rings.orderBy("ring_km"))
    write_lines(
        density,
        format_density_line(),
        output_dir or new_folder(spark, "radial-density"),
    )
    return density


def radial_density_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare offence groups by their density in 1 km rings around each group's own centroid."""
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    located = incidents.filter(is_located()).select("iucr", *ROW_POINT)
    per_code = located.groupBy("iucr").agg(
        count("*").alias("n"), *(F.sum(axis).alias(axis) for axis in ROW_POINT)
    )
    # This window runs over pre-aggregated rows, one per code and group, rather than individual incidents.
    window = Window.partitionBy("primary_description")
    weight = col("weight")
    total_n = F.sum(weight * col("n")).over(window)
    means = {
        name: F.sum(weight * col(axis)).over(window) / total_n
        for name, axis in zip(CENTRE_POINT, ROW_POINT)
    }
    weighted_codes = per_code.join(
        get_code_weights(codes, "primary_description"), "iucr"
    )
    centroids = checkpoint(weighted_codes.withColumns(means).drop("n", *ROW_POINT))
    rings = ring_counts(
        lookup_join(located, centroids, ["iucr"]),
        CENTRE_POINT,
        "primary_description",
        *CENTRE_POINT,
    )
    return rings.select(
        "primary_description", "ring_km", *CENTRE_POINT, "n", ring_density()
    )


def count_by_year_and_ring(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Return ``(calendar_year, ring_km, n)`` for index offences with a date, around the centroid of all incidents."""
    dated = select_index_offences(
        incidents.filter(isnotnull("occurred_on")), codes, "occurred_on"
    )
    return ring_counts(
        dated.withColumn("calendar_year", year("occurred_on")),
        compute_centroid(incidents),
        "calendar_year",
    )


def radial_density_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ring density of index offences per calendar year, with each ring's year-over-year count ratio."""
    rings = count_by_year_and_ring(
        *read_tables(spark, data_dir, "incidents", "offence_codes")
    )
    prior_year = (
        Window.partitionBy("ring_km").orderBy("calendar_year").rangeBetween(-1, -1)
    )
    return rings.select(
        "*",
        ring_density(),
        (col("n") / F.sum("n").over(prior_year)).alias("ratio_to_year_before"),
    )


def density_decay_fit(
    spark: SparkSession, data_dir: str, study_area_km: int = STUDY_AREA_KM
) -> DataFrame:
    """Fit ``density = centre_density * exp(-decay_per_km * distance)`` to each year's index offences.

    The fit is a least-squares regression of log density on mid-ring distance, over the non-empty rings in the
    study area. Years with fewer than three such rings are excluded.
    """
    rings = count_by_year_and_ring(
        *read_tables(spark, data_dir, "incidents", "offence_codes")
    )
    # Divide by pi only after the fit, so equal densities stay exactly equal and their r_squared stays undefined.
    x = col("ring_km") + 0.5
    y = log(col("n") / (col("ring_km") * 2 + 1))
    fits = (
        rings.filter(col("ring_km") < study_area_km)
        .groupBy("calendar_year")
        .agg(
            count("*").cast("int").alias("n_rings"),
            (exp(regr_intercept(y, x)) / math.pi).alias("centre_density"),
            (-regr_slope(y, x)).alias("decay_per_km"),
            try_divide(covar_pop(y, x) ** 2, var_pop(x) * var_pop(y)).alias(
                "r_squared"
            ),
        )
    )
    return fits.filter(col("n_rings") >= MIN_RINGS_TO_FIT)


def distance_band_density(
    spark: SparkSession,
    data_dir: str,
    bands: Sequence[DistanceBand] = DEFAULT_BANDS,
    centre: Point = CITY_CENTRE,
) -> DataFrame:
    """Compute the count and density of index offences in the given distance bands around a known centre.

    Bands may overlap or leave gaps. Every band is returned; empty bands have zero count and density.
    """
    if not bands or any(not 0 <= from_km < to_km for _, from_km, to_km in bands):
        raise ValueError("Give at least one band, each with 0 <= from_km < to_km.")
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    # Band bounds are whole kilometres, so each band is a range of rings and the incidents are aggregated only once.
    band_rings = table_from_rows(
        spark, dict.fromkeys(map(tuple, bands)), "band string, from_km int, to_km int"
    )
    last_ring = greatest("from_km", least(col("to_km") - 1, lit(OUTERMOST_RING)))
    band_rings = band_rings.withColumn(
        "ring_km", explode(sequence("from_km", last_ring))
    )
    counts = (
        band_rings.join(
            ring_counts(select_index_offences(incidents, codes), centre),
            "ring_km",
            "left",
        )
        .groupBy("band", "from_km", "to_km")
        .agg(zeroifnull(F.sum("n")).alias("n"))
    )
    area = (col("to_km") ** 2 - col("from_km") ** 2) * math.pi
    return counts.withColumn("density_per_km2", col("n") / area)


def incident_ring_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's distance from the centroid, its ring and its contribution to that ring's density.

    All three are null for an incident that is not geolocated.
    """
    incidents = read_table(spark, data_dir, "incidents")
    return (
        incidents.select(
            "id",
            when(is_located(), distance_km(compute_centroid(incidents))).alias(
                "distance_km"
            ),
        )
        .withColumn("ring_km", ring_index(col("distance_km")))
        .withColumn("ring_weight", 1 / ring_area_km2("ring_km"))
    )
