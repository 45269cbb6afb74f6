"""DuckDB reference queries for the station jobs, using a cross join of incidents and stations."""

from blotter.plans.populations_sql import (
    INDEX_OFFENCES,
    IS_LOCATED,
    LOCATED,
    distance_sql,
)

_STATIONS = f"(SELECT * FROM stations WHERE {IS_LOCATED})"
_DISTANCE_FROM_STATION = distance_sql(
    "s.latitude", "s.longitude", "i.latitude", "i.longitude"
)

STATION_RADIAL_DENSITY = f"""
SELECT station_id, ring_no, count(*) AS n, count(*) / (pi() * 0.25 * (2 * ring_no + 1)) AS density_per_km2
FROM (SELECT station_id, floor({_DISTANCE_FROM_STATION} / 0.5)::INTEGER AS ring_no FROM {INDEX_OFFENCES} i, {_STATIONS} s)
WHERE ring_no < 10 GROUP BY station_id, ring_no
"""

NEAREST_STATION = f"""
SELECT id, station_id, distance_km
FROM (SELECT DISTINCT id FROM incidents)
LEFT JOIN (
    SELECT id, station_id, {_DISTANCE_FROM_STATION} AS distance_km FROM {LOCATED} i, {_STATIONS} s
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_km, station_id) = 1
) USING (id)
"""
