"""DuckDB reference queries for the density jobs."""

from blotter.plans.populations_sql import (
    DISTANCE_FROM_CENTROID,
    DISTANCE_FROM_CITY_CENTRE,
    INDEX_OFFENCES,
    IS_LOCATED,
    LOCATED,
    density_sql,
    distance_sql,
)

RADIAL_DENSITY = f"""
SELECT ring_km, count(*) AS n, {density_sql()}
FROM (SELECT floor({DISTANCE_FROM_CENTROID})::INTEGER AS ring_km FROM {INDEX_OFFENCES})
GROUP BY ring_km
"""

RADIAL_DENSITY_BY_TYPE = f"""
WITH members AS (
    SELECT primary_description, latitude, longitude,
           avg(latitude) OVER kind AS centre_latitude, avg(longitude) OVER kind AS centre_longitude
    FROM {LOCATED} JOIN offence_codes ON code = iucr
    WINDOW kind AS (PARTITION BY primary_description)
)
SELECT primary_description, ring_km, centre_latitude, centre_longitude, count(*) AS n, {density_sql()}
FROM (SELECT *, floor({distance_sql("centre_latitude", "centre_longitude")})::INTEGER AS ring_km FROM members)
GROUP BY primary_description, ring_km, centre_latitude, centre_longitude
"""

_YEARLY_RINGS = f"""
SELECT calendar_year, ring_km, count(*) AS n, {density_sql()}
FROM (
    SELECT year(occurred_on)::INTEGER AS calendar_year, floor({DISTANCE_FROM_CENTROID})::INTEGER AS ring_km
    FROM {INDEX_OFFENCES} WHERE occurred_on IS NOT NULL
)
GROUP BY calendar_year, ring_km
"""

RADIAL_DENSITY_BY_YEAR = f"""
WITH rings AS ({_YEARLY_RINGS})
SELECT r.*, r.n / earlier.n AS ratio_to_year_before
FROM rings r LEFT JOIN rings earlier ON earlier.ring_km = r.ring_km AND earlier.calendar_year = r.calendar_year - 1
"""

DENSITY_DECAY_FIT = f"""
WITH points AS (
    SELECT calendar_year, ring_km + 0.5e0 AS x, ln(n / (2 * ring_km + 1) / pi()) AS y
    FROM ({_YEARLY_RINGS}) WHERE ring_km < 30
)
SELECT calendar_year, count(*)::INTEGER AS n_rings, exp(regr_intercept(y, x)) AS centre_density,
       -regr_slope(y, x) AS decay_per_km, CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY calendar_year HAVING count(*) >= 3
"""

DISTANCE_BAND_DENSITY = f"""
WITH bands(band, from_km, to_km) AS (
    VALUES ('core', 0, 2), ('inner', 2, 5), ('middle', 5, 10), ('outer', 10, 20), ('fringe', 20, 50),
           ('remote', 50, 100)
)
SELECT band, from_km, to_km, count(km) AS n,
       count(km) / (pi() * (to_km * to_km - from_km * from_km)) AS density_per_km2
FROM bands LEFT JOIN (SELECT {DISTANCE_FROM_CITY_CENTRE} AS km FROM {INDEX_OFFENCES}) ON km >= from_km AND km < to_km
GROUP BY band, from_km, to_km
"""

INCIDENT_RING_WEIGHTS = f"""
SELECT id, distance_km, floor(distance_km)::INTEGER AS ring_km, 1 / (pi() * (2 * floor(distance_km) + 1)) AS ring_weight
FROM (SELECT id, CASE WHEN {IS_LOCATED} THEN {DISTANCE_FROM_CENTROID} END AS distance_km FROM incidents)
"""
