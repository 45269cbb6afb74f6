"""DuckDB reference queries for the enrichment jobs."""

from blotter.plans.populations_sql import INDEX_OFFENCES

ENRICH_INCIDENTS = """
SELECT id, occurred_on, iucr, primary_description, secondary_description, is_index
FROM incidents LEFT JOIN offence_codes ON code = iucr
"""

EXTRACT_INDEX_INCIDENTS = f"SELECT * FROM {INDEX_OFFENCES}"

SKEWED_BLOCK_JOIN = """
SELECT id, i.block, b.block IS NOT NULL AS registered, land_use,
       b.latitude AS block_latitude, b.longitude AS block_longitude
FROM incidents i LEFT JOIN street_blocks b ON b.block = i.block
"""

CODE_DISTRICT_MATRIX = """
SELECT code, d.district, (SELECT count(*) FROM incidents i WHERE i.iucr = code AND i.district = d.district) AS n
FROM (SELECT DISTINCT code FROM offence_codes), (SELECT DISTINCT district FROM incidents WHERE district IS NOT NULL) d
"""
