"""SQL fragments shared by the DuckDB reference queries. They favour readability over performance."""

from blotter.schemas import INCIDENTS

INCIDENT_COLUMNS = ", ".join(INCIDENTS.names)

IS_LOCATED = "coalesce(isfinite(latitude) AND isfinite(longitude), false)"
IS_UNMATCHED = (
    "NOT EXISTS (SELECT 1 FROM offence_codes listed WHERE listed.code = iucr)"
)

LOCATED = f"(SELECT * FROM incidents WHERE {IS_LOCATED})"
INDEX_OFFENCES = f"(SELECT i.* FROM {LOCATED} i JOIN offence_codes c ON c.code = i.iucr AND c.is_index)"
PLANE_POINTS = """(
    SELECT district, x_coordinate::BIGINT AS x, y_coordinate::BIGINT AS y FROM incidents
    WHERE x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL AND (x_coordinate <> 0 OR y_coordinate <> 0)
)"""


def distance_sql(
    from_latitude: str,
    from_longitude: str,
    latitude: str = "latitude",
    longitude: str = "longitude",
) -> str:
    haversine = (
        f"pow(sin(radians({latitude} - {from_latitude}) / 2), 2) "
        f"+ pow(sin(radians({longitude} - {from_longitude}) / 2), 2) "
        f"* cos(radians({latitude})) * cos(radians({from_latitude}))"
    )
    return f"(2 * 6368.607e0 * asin(sqrt(least(greatest({haversine}, 0), 1))))"


def density_sql(count: str = "count(*)") -> str:
    return f"{count} / (pi() * (2 * ring_km + 1)) AS density_per_km2"


DISTANCE_FROM_CENTROID = distance_sql(
    f"(SELECT avg(latitude) FROM {LOCATED})", f"(SELECT avg(longitude) FROM {LOCATED})"
)
DISTANCE_FROM_CITY_CENTRE = distance_sql("41.85e0", "(-87.70e0)")
