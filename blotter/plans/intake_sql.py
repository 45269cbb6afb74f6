"""DuckDB reference query for the ingestion reconciliation report, computed by ranking all records per id."""

from blotter.plans.deliveries_sql import PARSED_FILES
from blotter.plans.loading_sql import parsed_lines_sql
from blotter.plans.populations_sql import INCIDENT_COLUMNS

RECONCILE_INCIDENT_SOURCES = f"""
WITH records AS (
    SELECT 'stored' AS source, [0, 0, 0]::BIGINT[] AS place, NULL::VARCHAR AS reason, {INCIDENT_COLUMNS} FROM incidents
    UNION ALL SELECT 'export', [1, line_id, 0], reason, {INCIDENT_COLUMNS} FROM {parsed_lines_sql("incident_lines")}
    UNION ALL SELECT 'files', [2, file_id, line_no], reason, {INCIDENT_COLUMNS} FROM {PARSED_FILES}
    UNION ALL SELECT 'feed', [3, delivery_id, 0], NULL, {INCIDENT_COLUMNS} FROM incident_updates
),
judged AS (
    SELECT source,
           CASE WHEN reason IS NOT NULL THEN 'invalid' WHEN id IS NULL THEN 'no_id'
                WHEN row_number() OVER newest = 1 THEN 'kept'
                WHEN record IS NOT DISTINCT FROM first(record) OVER newest THEN 'repeat'
                ELSE 'superseded' END AS outcome
    FROM (SELECT *, struct_pack({INCIDENT_COLUMNS}) AS record FROM records)
    WINDOW newest AS (PARTITION BY id, reason ORDER BY updated_on DESC NULLS LAST, place DESC)
)
SELECT source, outcome, count(*) AS n FROM judged GROUP BY ALL
"""
