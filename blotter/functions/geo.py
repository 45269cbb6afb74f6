"""Column expressions for coordinates, great-circle distances and distance rings."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    floor,
    isnotnull,
    lit,
    radians,
    sin,
    sqrt,
)

# The Earth's radius at the city's latitude, slightly less than the usual mean radius.
EARTH_RADIUS_KM = 6368.607
KM_PER_FOOT = 0.0003048


class Point(NamedTuple):
    """A latitude and longitude in degrees. Each coordinate is a number, a column expression or a column name."""

    latitude: float | str | Column | None
    longitude: float | str | Column | None

    def columns(self) -> tuple[Column, ...]:
        return tuple(
            col(value) if isinstance(value, str) else lit(value) for value in self
        )


ROW_POINT = Point("latitude", "longitude")
CENTRE_POINT = Point("centre_latitude", "centre_longitude")
CITY_CENTRE = Point(41.85, -87.70)


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Nulls propagate."""
    return F.abs(value) < math.inf


def is_located() -> Column:
    """Check that both ``latitude`` and ``longitude`` are non-null and finite."""
    return is_finite("latitude") & is_finite("longitude")


def is_on_plane() -> Column:
    """Check that the row has projected coordinates other than (0, 0), which marks failed geocoding."""
    x = col("x_coordinate")
    y = col("y_coordinate")
    return isnotnull(x) & isnotnull(y) & ((x != 0) | (y != 0))


def distance_km(
    origin: Point, point: Point = ROW_POINT, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Compute the great-circle distance with the haversine formula. Null and NaN coordinates propagate."""
    from_latitude, from_longitude = origin.columns()
    to_latitude, to_longitude = point.columns()
    cos_product = cos(radians(from_latitude)) * cos(radians(to_latitude))
    h = (
        _haversine(to_latitude - from_latitude)
        + _haversine(to_longitude - from_longitude) * cos_product
    )
    # Rounding can push h just outside [0, 1], for example between antipodes.
    return atan2(sqrt(F.abs(h)), sqrt(F.abs(1 - h))) * (2 * radius_km)


def _haversine(degrees: Column) -> Column:
    sine = sin(degrees * (math.pi / 360))
    return sine * sine


def ring_index(distance: Column, width_km: float = 1.0) -> Column:
    """Return the ring index for a distance. Ring d covers ``[d * width_km, (d + 1) * width_km)``."""
    return floor(distance / width_km).cast("int")


def ring_area_km2(ring: str, width_km: float = 1.0) -> Column:
    """Return the area of the ring whose index is in the column ``ring``."""
    return (col(ring) * 2.0 + 1) * (math.pi * width_km**2)


def ring_density(
    count_col: str = "n", ring: str = "ring_km", width_km: float = 1.0
) -> Column:
    """Return a ring's count per square kilometre, aliased as ``density_per_km2``."""
    return (col(count_col) / ring_area_km2(ring, width_km)).alias("density_per_km2")


def local_position(
    point: Point = ROW_POINT, origin: Point = CITY_CENTRE
) -> tuple[Column, Column, Column]:
    """Convert a point to Cartesian east-north-up (ENU) coordinates, in kilometres from a fixed ``origin``.

    This is a rigid transformation, so Euclidean distances are exact everywhere, including across the poles and
    the antimeridian. Use ``chord_km`` to convert a great-circle distance to a Euclidean one.
    """
    latitude, longitude = point.columns()
    delta_longitude = radians(longitude - origin.longitude)
    z = sin(radians(latitude)) * EARTH_RADIUS_KM
    axis_distance = cos(radians(latitude)) * EARTH_RADIUS_KM
    x = axis_distance * cos(delta_longitude)
    sin_origin = math.sin(math.radians(origin.latitude))
    cos_origin = math.cos(math.radians(origin.latitude))
    return (
        axis_distance * sin(delta_longitude),
        z * cos_origin - x * sin_origin,
        z * sin_origin + x * cos_origin - EARTH_RADIUS_KM,
    )


def chord_km(distance: float) -> float:
    """Convert a great-circle ``distance`` to the corresponding chord (straight-line) length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(distance / EARTH_RADIUS_KM, math.pi) / 2)
