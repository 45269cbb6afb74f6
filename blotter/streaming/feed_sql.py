"""DuckDB reference queries for the streaming feed views after the entire stream has been processed."""

from blotter.plans.feed_sql import IS_LATEST_VERSION
from blotter.plans.populations_sql import INCIDENT_COLUMNS, IS_UNMATCHED

STREAM_MISSING_CODES = f"""
SELECT iucr, count(DISTINCT delivery_id) AS n,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM incident_updates WHERE {IS_UNMATCHED} GROUP BY iucr
"""

STREAM_SLIDING_DISTRICT_COUNTS = """
SELECT window_start, district, count(DISTINCT delivery_id) AS n,
       count(DISTINCT delivery_id) FILTER (is_index) AS n_index
FROM (
    SELECT received_at::DATE - unnest(range(7))::INTEGER AS window_start, district, delivery_id,
           iucr IN (SELECT code FROM offence_codes WHERE is_index) AS is_index
    FROM incident_updates
)
GROUP BY window_start, district
"""

STREAM_UPSERT_INCIDENTS = f"SELECT {INCIDENT_COLUMNS}, delivery_id FROM incident_updates QUALIFY {IS_LATEST_VERSION}"
