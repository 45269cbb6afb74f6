"""DuckDB reference query for the full report: the union of the individual analyses, run on the parsed input lines."""

from blotter.plans.centres_sql import INCIDENT_CENTROID
from blotter.plans.code_audit_sql import (
    JOIN_COVERAGE,
    MISSING_CODE_CANDIDATES,
    MISSING_CODE_COUNTS,
)
from blotter.plans.density_sql import RADIAL_DENSITY
from blotter.plans.loading_sql import LOAD_CODES, LOAD_INCIDENTS
from blotter.plans.profile_sql import (
    CODE_FREQUENCIES,
    DATASET_PROFILE,
    FILTER_INDEX_CODES,
)

FULL_INCIDENT_REPORT = f"""
WITH incidents AS MATERIALIZED ({LOAD_INCIDENTS}), offence_codes AS MATERIALIZED ({LOAD_CODES})
SELECT section, code, primary_description, secondary_description, ring_km, n, latitude, longitude, density_per_km2
FROM (
    SELECT 'incidents' AS section, n_incidents AS n FROM ({DATASET_PROFILE})
    UNION ALL BY NAME SELECT 'codes' AS section, n_codes AS n FROM ({DATASET_PROFILE})
    UNION ALL BY NAME SELECT 'index_codes' AS section, n_index_codes AS n FROM ({DATASET_PROFILE})
    UNION ALL BY NAME SELECT 'joined' AS section, n_joined AS n FROM ({JOIN_COVERAGE})
    UNION ALL BY NAME SELECT 'per_code' AS section, iucr AS code, n FROM ({CODE_FREQUENCIES})
    UNION ALL BY NAME SELECT 'missing' AS section, iucr AS code, n FROM ({MISSING_CODE_COUNTS})
    UNION ALL BY NAME SELECT 'index_list' AS section, * FROM ({FILTER_INDEX_CODES})
    UNION ALL BY NAME SELECT 'candidates' AS section, * FROM ({MISSING_CODE_CANDIDATES})
    UNION ALL BY NAME SELECT 'centroid' AS section, * FROM ({INCIDENT_CENTROID})
    UNION ALL BY NAME SELECT 'density' AS section, * FROM ({RADIAL_DENSITY})
)
"""
