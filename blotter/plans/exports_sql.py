"""DuckDB reference queries for the export jobs."""

from pyspark.sql.types import DateType, DoubleType, StringType

from blotter.schemas import INCIDENTS

_REPLACE_NEWLINES_TEMPLATE = "translate(@, chr(13) || chr(10), '  ')"

# SQL templates that format each data type as a CSV field; @ is the placeholder for the column.
_CSV_FORMAT_TEMPLATES = {
    StringType(): f"""if(regexp_matches(@, '[,"]'), '"' || replace({_REPLACE_NEWLINES_TEMPLATE}, '"', '""') || '"', {_REPLACE_NEWLINES_TEMPLATE})""",
    DateType(): "strftime(@, '%m/%d/%Y 12:00:00 AM')",
    DoubleType(): "CASE WHEN isfinite(@) THEN @::VARCHAR END",
}
_CSV_FIELDS = ", ".join(
    f"coalesce({_CSV_FORMAT_TEMPLATES.get(field.dataType, '@::VARCHAR').replace('@', field.name)}, '')"
    for field in INCIDENTS
)

EXPORT_INCIDENTS_CSV = (
    f"SELECT concat_ws(',', {_CSV_FIELDS}) AS line_text FROM incidents"
)

SEQUENCE_FILE_ROUND_TRIP = """
SELECT id AS record_key, concat(iucr, chr(9), primary_type, chr(9), description) AS record_value FROM incidents
"""

SEND_INCIDENTS_TO_SINK = (
    "SELECT DISTINCT id, iucr, occurred_on, description FROM incidents"
)

ARCHIVE_DELIVERED_FILES = """
SELECT file_id, strlen(file_text) AS n_bytes, sha256(file_text) AS sha256 FROM incident_files
"""
