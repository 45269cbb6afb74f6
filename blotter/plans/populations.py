"""Incident subsets shared across the analyses.

Incidents join to the code table on an exact ``iucr`` match, and null keys never match. The code table may contain
duplicate codes, and each duplicate counts. Its rows are therefore pre-aggregated into a ``weight`` before the join,
which avoids fanning out rows that are only going to be counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from blotter.functions.geo import ROW_POINT, Point, is_located, is_on_plane
from blotter.operators.grouping import count_by
from blotter.operators.joins import lookup_join


def get_code_weights(codes: DataFrame, *extra_columns: str) -> DataFrame:
    """Count the code table rows for each code, returning ``(iucr, *extra_columns, weight)``."""
    return codes.groupBy(col("code").alias("iucr"), *extra_columns).agg(
        count("*").alias("weight")
    )


def get_index_weights(codes: DataFrame, *extra_columns: str) -> DataFrame:
    """Count the index offence rows for each code, returning ``(iucr, *extra_columns, weight)``."""
    return get_code_weights(codes.filter("is_index"), *extra_columns)


def get_code_flags(codes: DataFrame) -> DataFrame:
    """Return one ``(iucr, is_index)`` row per code; ``is_index`` is true if any row for that code is flagged."""
    return codes.groupBy(col("code").alias("iucr")).agg(
        F.max("is_index").alias("is_index")
    )


def filter_unmatched(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the rows whose ``iucr`` is null or not in the code table."""
    known_codes = codes.select(col("code").alias("iucr")).distinct()
    return lookup_join(df, known_codes, ["iucr"], "left_anti").select(*df.columns)


def select_index_offences(
    incidents: DataFrame, codes: DataFrame, *columns: str
) -> DataFrame:
    """Select the coordinates, ``weight`` and any extra ``columns`` of located incidents with an index code."""
    located = incidents.filter(is_located()).select("iucr", *ROW_POINT, *columns)
    return lookup_join(located, get_index_weights(codes), ["iucr"]).drop("iucr")


def count_incidents_by_point(incidents: DataFrame) -> DataFrame:
    """Return the number of located incidents ``n`` at each distinct point."""
    return count_by(incidents.filter(is_located()), *ROW_POINT)


def select_plane_points(incidents: DataFrame, *columns: str) -> DataFrame:
    """Select ``x`` and ``y`` in feet for geocoded incidents, cast to long to prevent arithmetic overflow."""
    x, y = (col(f"{axis}_coordinate").cast("long").alias(axis) for axis in "xy")
    return incidents.filter(is_on_plane()).select(*columns, x, y)


def centroid(incidents: DataFrame) -> DataFrame:
    """Return one row with the mean ``latitude`` and ``longitude`` of all ``n`` located incidents.

    An arithmetic mean of degrees is adequate for one city, but wrong for an area that crosses the antimeridian.
    """
    return incidents.filter(is_located()).agg(
        avg("latitude").alias("latitude"),
        avg("longitude").alias("longitude"),
        count("*").alias("n"),
    )


def compute_centroid(incidents: DataFrame) -> Point:
    """Collect the centroid for use as literals in later plans. Both coordinates are None if no incident is located."""
    centroid_row = centroid(incidents).first()
    return Point(centroid_row.latitude, centroid_row.longitude)
