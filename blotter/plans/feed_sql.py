"""DuckDB reference queries for the change feed jobs."""

from blotter.plans.populations_sql import INCIDENT_COLUMNS
from blotter.schemas import INCIDENTS

_VERSIONS = f"""(
    SELECT *, NULL::BIGINT AS delivery_id FROM incidents
    UNION ALL SELECT {INCIDENT_COLUMNS}, delivery_id FROM incident_updates
)"""
_SAME_RECORD = " AND ".join(
    f"f.{name} IS NOT DISTINCT FROM s.{name}" for name in INCIDENTS.names
)

IS_LATEST_VERSION = "row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST, delivery_id DESC NULLS LAST) = 1"

UNION_INCIDENT_SOURCES = f"""
SELECT 'stored' AS origin, * FROM incidents UNION ALL SELECT 'feed', {INCIDENT_COLUMNS} FROM incident_updates
"""

INTERSECT_INCIDENT_SOURCES = (
    f"SELECT * FROM incidents INTERSECT SELECT {INCIDENT_COLUMNS} FROM incident_updates"
)

SUBTRACT_KNOWN_RECORDS = f"SELECT {INCIDENT_COLUMNS} FROM incident_updates f ANTI JOIN incidents s ON {_SAME_RECORD}"

COGROUP_CASE_CODES = """
SELECT case_number,
       coalesce(list(iucr ORDER BY iucr NULLS FIRST) FILTER (is_stored), []) AS stored_codes,
       coalesce(list(iucr ORDER BY iucr NULLS FIRST) FILTER (NOT is_stored), []) AS feed_codes
FROM (
    SELECT case_number, iucr, true AS is_stored FROM incidents
    UNION ALL SELECT case_number, iucr, false FROM incident_updates
)
GROUP BY case_number
"""

UPSERT_INCIDENTS = f"SELECT * FROM {_VERSIONS} QUALIFY {IS_LATEST_VERSION}"

INCIDENT_HISTORY = f"""
WITH daily AS (
    SELECT * FROM {_VERSIONS} WHERE updated_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_on ORDER BY delivery_id DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM daily WINDOW w AS (PARTITION BY id ORDER BY updated_on)
    QUALIFY row_number() OVER w = 1 OR iucr IS DISTINCT FROM lag(iucr) OVER w
        OR block IS DISTINCT FROM lag(block) OVER w OR arrest IS DISTINCT FROM lag(arrest) OVER w
)
SELECT id, (row_number() OVER w)::INTEGER AS version_no, iucr, block, arrest,
       updated_on AS valid_from, lead(updated_on) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY id ORDER BY updated_on)
"""

RECLASSIFICATION_COUNTS = f"""
WITH index_codes AS (SELECT code FROM offence_codes WHERE is_index)
SELECT district, count(*) AS n_revised, count(*) FILTER (recoded) AS n_recoded,
       count(*) FILTER (was_index AND NOT is_index) AS n_downgraded,
       count(*) FILTER (is_index AND NOT was_index) AS n_upgraded
FROM (
    SELECT s.district, s.iucr IS DISTINCT FROM u.iucr AS recoded,
           coalesce(s.iucr IN (FROM index_codes), false) AS was_index,
           coalesce(u.iucr IN (FROM index_codes), false) AS is_index
    FROM (SELECT DISTINCT * FROM incidents) s JOIN ({UPSERT_INCIDENTS}) u USING (id) WHERE delivery_id IS NOT NULL
)
GROUP BY district
"""
