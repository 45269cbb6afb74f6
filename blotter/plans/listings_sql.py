"""DuckDB reference queries for the listing jobs."""

DISTINCT_INCIDENTS = "SELECT *, count(*) AS n_copies FROM incidents GROUP BY ALL"

SORT_INCIDENTS_BY_CODE = """
SELECT row_number() OVER (ORDER BY iucr NULLS FIRST, occurred_on NULLS FIRST, id) AS row_no, iucr, occurred_on, id
FROM incidents
"""

EARLIEST_INCIDENTS = """
SELECT row_number() OVER (ORDER BY occurred_on, id)::INTEGER AS row_no, * FROM incidents
WHERE occurred_on IS NOT NULL QUALIFY row_no <= 100
"""

BLOCK_CODE_LISTS = """
SELECT block, occurred_year, count(*) AS n, list(iucr ORDER BY occurred_on NULLS FIRST, id) AS codes
FROM incidents GROUP BY block, occurred_year
"""
