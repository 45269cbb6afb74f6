"""DuckDB reference queries for the location jobs."""

from blotter.plans.populations_sql import IS_LOCATED, LOCATED, distance_sql

REPAIR_LOCATIONS = f"""
WITH judged AS (
    SELECT *, CASE WHEN NOT {IS_LOCATED} THEN CASE WHEN mid_latitude IS NULL THEN 'none' ELSE 'block' END
                   WHEN mid_latitude IS NULL THEN 'own'
                   WHEN {distance_sql("mid_latitude", "mid_longitude")} <= 1 THEN 'own'
                   ELSE 'block' END AS location_source
    FROM (SELECT DISTINCT id, block, latitude, longitude FROM incidents)
    LEFT JOIN (
        SELECT block, latitude AS mid_latitude, longitude AS mid_longitude FROM street_blocks WHERE {IS_LOCATED}
    ) USING (block)
)
SELECT id, if(location_source = 'own', latitude, mid_latitude) AS latitude,
       if(location_source = 'own', longitude, mid_longitude) AS longitude, location_source
FROM judged
"""

FORMAT_LOCATION = f"""
SELECT north || ', ' || east AS point_label, 'https://maps.example/search/' || north || ',' || east AS map_url,
       count(*) AS n
FROM (
    SELECT if(latitude = 0, '0.0', latitude::VARCHAR) AS north, if(longitude = 0, '0.0', longitude::VARCHAR) AS east
    FROM {LOCATED}
)
GROUP BY ALL
"""
