"""DuckDB reference query for the streaming load after all lines have been processed."""

from blotter.plans.loading_sql import LOAD_INCIDENTS

STREAM_LOAD_INCIDENTS = f"SELECT DISTINCT * FROM ({LOAD_INCIDENTS})"
