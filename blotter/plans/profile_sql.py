"""DuckDB reference queries for the profiling jobs."""

from blotter.schemas import INCIDENTS

DATASET_PROFILE = """
SELECT (SELECT count(*) FROM incidents) AS n_incidents, count(*) AS n_codes, count(*) FILTER (is_index) AS n_index_codes
FROM offence_codes
"""

CODE_FREQUENCIES = """
SELECT *, row_number() OVER (ORDER BY n, iucr NULLS FIRST) AS row_no,
       coalesce(iucr, 'null') || ' = ' || n AS report_line
FROM (SELECT iucr, count(*) AS n FROM incidents GROUP BY iucr)
"""

FILTER_INDEX_CODES = "SELECT * FROM offence_codes WHERE is_index"

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null, "
    f"count(DISTINCT {name}) AS n_distinct FROM incidents"
    for name in INCIDENTS.names
)

KEY_SKEW_REPORT = "UNION ALL".join(f"""
SELECT '{name}' AS key_column, (SELECT count(*) - count({name}) FROM incidents) AS n_null, count(*) AS n_keys,
       first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_rows,
       list(n ORDER BY n)[(count(*) + 1) // 2] AS median_rows, max(n) / avg(n) AS skew_ratio
FROM (SELECT {name} AS v, count(*) AS n FROM incidents WHERE {name} IS NOT NULL GROUP BY 1)
""" for name in ("iucr", "block", "district", "case_number"))

# DuckDB's lower() does not apply Unicode's special casing rules for dotted capital I and final sigma.
DESCRIPTION_WORD_COUNTS = r"""
WITH found AS (
    SELECT row_id, unnest(regexp_extract_all(description, '[\p{L}\p{N}]+')) AS token
    FROM (SELECT row_number() OVER () AS row_id, description FROM incidents)
)
SELECT lower(regexp_replace(replace(token, 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}])Σ$', '\1ς')) AS word,
       count(*) AS n, count(DISTINCT row_id) AS n_incidents
FROM found GROUP BY 1
"""
