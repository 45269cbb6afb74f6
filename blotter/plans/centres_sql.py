"""DuckDB reference queries for the jobs in ``centres``."""

from blotter.plans.populations_sql import DISTANCE_FROM_CENTROID, LOCATED, distance_sql

INCIDENT_CENTROID = f"SELECT avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS n FROM {LOCATED}"

CENTROID_DRIFT = f"""
WITH months AS (
    SELECT date_trunc('month', occurred_on)::DATE AS month_start, count(*) AS n,
           avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM {LOCATED} WHERE occurred_on IS NOT NULL GROUP BY 1
)
SELECT m.*,
       CASE WHEN b.n > 0 THEN {distance_sql("b.latitude", "b.longitude", "m.latitude", "m.longitude")} END AS shift_km
FROM months m LEFT JOIN months b ON b.month_start + INTERVAL 1 MONTH = m.month_start
"""

INCIDENT_EXTENT = f"""
SELECT (SELECT min(occurred_on) FROM incidents) AS first_day, (SELECT max(occurred_on) FROM incidents) AS last_day,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude, max({DISTANCE_FROM_CENTROID}) AS max_distance_km
FROM {LOCATED}
"""

FARTHEST_POINTS = f"""
SELECT row_number() OVER (ORDER BY distance_km DESC, latitude, longitude)::INTEGER AS row_no, *
FROM (
    SELECT *, {DISTANCE_FROM_CENTROID} AS distance_km
    FROM (SELECT latitude, longitude, count(*) AS n FROM {LOCATED} GROUP BY ALL)
)
QUALIFY row_no <= 100
"""

CONTAINMENT_RADII = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY iucr ORDER BY km) AS place, count(*) OVER (PARTITION BY iucr) AS n
    FROM (SELECT iucr, {DISTANCE_FROM_CENTROID} AS km FROM {LOCATED})
)
SELECT iucr, n,
       min(km) FILTER (place * 100 >= 50 * n) AS r50_km,
       min(km) FILTER (place * 100 >= 90 * n) AS r90_km,
       min(km) FILTER (place * 100 >= 99 * n) AS r99_km
FROM ranked GROUP BY iucr, n
"""
