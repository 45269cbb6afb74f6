"""DuckDB reference queries for the code audit jobs."""

from blotter.plans.loading_sql import LOAD_CODES
from blotter.plans.populations_sql import IS_UNMATCHED

JOIN_COVERAGE = f"""
SELECT (SELECT count(*) FROM incidents JOIN offence_codes ON code = iucr) AS n_joined,
       (SELECT count(*) FROM incidents WHERE NOT {IS_UNMATCHED}) AS n_matched,
       (SELECT count(*) FROM incidents WHERE {IS_UNMATCHED}) AS n_unmatched
"""

UNMATCHED_INCIDENT_AUDIT = f"SELECT * FROM incidents WHERE {IS_UNMATCHED}"

MISSING_CODE_COUNTS = f"""
SELECT iucr, count(*) AS n, row_number() OVER (ORDER BY count(*), iucr NULLS FIRST) AS row_no
FROM incidents WHERE {IS_UNMATCHED} GROUP BY iucr
"""

MISSING_CODE_CANDIDATES = f"""
SELECT DISTINCT iucr AS code, primary_type AS primary_description, description AS secondary_description,
       false AS is_index
FROM incidents WHERE {IS_UNMATCHED}
"""

FIRST_UNMATCHED_INCIDENT = f"""
SELECT id, occurred_on, iucr, primary_type, description FROM incidents
WHERE occurred_on IS NOT NULL AND iucr IS NOT NULL AND {IS_UNMATCHED}
ORDER BY occurred_on, id LIMIT 1
"""

CODE_USAGE_AUDIT = """
WITH judged AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM offence_codes
        WHERE code = iucr AND primary_description = primary_type AND secondary_description = description
    ) AS other_wording
    FROM incidents
)
SELECT code, n_listed, count(id) AS n_incidents, count(id) FILTER (other_wording) AS n_other_wording,
       max(occurred_on) AS last_used
FROM (SELECT code, count(*) AS n_listed FROM offence_codes GROUP BY code) LEFT JOIN judged ON iucr = code
GROUP BY code, n_listed
"""

RECOVER_MISKEYED_CODES = f"""
WITH suspects AS (
    SELECT DISTINCT id, iucr,
           translate(trim(iucr, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS bare
    FROM incidents WHERE iucr IS NOT NULL AND {IS_UNMATCHED}
)
SELECT *, tidy_code IN (SELECT code FROM offence_codes) AS recovered
FROM (SELECT id, iucr, replace(repeat('0', greatest(4 - length(bare), 0)) || bare, ' ', '0') AS tidy_code FROM suspects)
"""


def _code_status_sql(code_table: str) -> str:
    return f"""CASE WHEN iucr IN (SELECT code FROM {code_table} WHERE is_index) THEN 'index'
                    WHEN iucr IN (SELECT code FROM {code_table}) THEN 'other' ELSE 'missing' END"""


CODE_EDITION_IMPACT = f"""
WITH next_edition AS ({LOAD_CODES})
SELECT * FROM (
    SELECT iucr, {_code_status_sql("offence_codes")} AS old_status, {_code_status_sql("next_edition")} AS new_status, n
    FROM (SELECT iucr, count(*) AS n FROM incidents GROUP BY iucr)
)
WHERE old_status <> new_status
"""

REPAIR_CODE_TABLE = f"""
SELECT *, false AS added FROM offence_codes
UNION ALL
SELECT iucr, kind, wording, false, true
FROM (
    SELECT iucr, coalesce(primary_type, '') AS kind, coalesce(description, '') AS wording, count(*) AS n
    FROM incidents WHERE iucr IS NOT NULL AND {IS_UNMATCHED} GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY iucr ORDER BY n DESC, kind, wording) = 1
"""
