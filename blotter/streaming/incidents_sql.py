"""DuckDB reference queries for the streaming incident aggregations after the entire stream has been processed."""

from blotter.plans.populations_sql import (
    DISTANCE_FROM_CITY_CENTRE,
    INDEX_OFFENCES,
    IS_LOCATED,
    density_sql,
)

STREAM_RADIAL_DENSITY = f"""
SELECT ring_km, count(*) AS n, {density_sql()}
FROM (SELECT floor({DISTANCE_FROM_CITY_CENTRE})::INTEGER AS ring_km FROM {INDEX_OFFENCES}) GROUP BY ring_km
"""

STREAM_DISTRICT_CENTROIDS = f"""
SELECT district, count(*) AS n, count(*) FILTER (located) AS n_located,
       avg(latitude) FILTER (located) AS latitude, avg(longitude) FILTER (located) AS longitude
FROM (SELECT *, {IS_LOCATED} AS located FROM incidents) GROUP BY district
"""

STREAM_BLOCK_BURSTS = """
WITH marked AS (
    SELECT *, coalesce(occurred_on - lag(occurred_on) OVER (PARTITION BY block ORDER BY occurred_on, id) > 7, true)
              AS opens
    FROM (SELECT DISTINCT id, block, occurred_on FROM incidents WHERE block IS NOT NULL AND occurred_on IS NOT NULL)
)
SELECT block, min(occurred_on) AS first_day, max(occurred_on) AS last_day, count(*) AS n
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY block ORDER BY occurred_on, id) AS burst FROM marked)
GROUP BY block, burst HAVING count(*) >= 3
"""
