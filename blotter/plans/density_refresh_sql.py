"""DuckDB reference query for the incremental density refresh, written as a full recompute."""

from blotter.plans.feed_sql import UPSERT_INCIDENTS
from blotter.plans.populations_sql import (
    DISTANCE_FROM_CITY_CENTRE,
    IS_LOCATED,
    density_sql,
)


def _ring_counts_sql(source_query: str) -> str:
    return f"""(
    SELECT floor({DISTANCE_FROM_CITY_CENTRE})::INTEGER AS ring_km, count(*) AS n
    FROM ({source_query}) JOIN offence_codes ON code = iucr AND is_index WHERE {IS_LOCATED} GROUP BY 1
)"""


INCREMENTAL_DENSITY_REFRESH = f"""
SELECT ring_km, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after, {density_sql("coalesce(a.n, 0)")}
FROM {_ring_counts_sql("SELECT DISTINCT * FROM incidents")} b FULL JOIN {_ring_counts_sql(UPSERT_INCIDENTS)} a USING (ring_km)
"""
