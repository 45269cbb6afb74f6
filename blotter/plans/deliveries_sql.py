"""DuckDB reference queries for the delivery jobs."""

from blotter.plans.loading_sql import parsed_lines_sql
from blotter.plans.populations_sql import INCIDENT_COLUMNS


def _split_lines_sql(text_expr: str) -> str:
    return f"""
    SELECT file_id, generate_subscripts(pieces, 1)::INTEGER AS line_no, unnest(pieces) AS line_text
    FROM (SELECT file_id, string_split(nullif(rtrim({text_expr}, chr(10)), ''), chr(10)) AS pieces FROM incident_files)
    """


PARSED_FILES = parsed_lines_sql(
    f"({_split_lines_sql('replace(file_text, chr(13) || chr(10), chr(10))')})"
)

SPLIT_FILE_LINES = _split_lines_sql("file_text")

SCAN_WHOLE_FILES = """
SELECT file_id, strlen(file_text) AS n_bytes, sha256(file_text) AS sha256,
       min(file_id) OVER (PARTITION BY file_text) AS first_file_id
FROM incident_files
"""

STRICT_FILE_LOAD = f"""
SELECT file_id, count(line_no) AS n_lines, count(reason) AS n_invalid,
       min(line_no) FILTER (reason IS NOT NULL) AS first_invalid_line, count(reason) = 0 AS accepted
FROM incident_files LEFT JOIN {PARSED_FILES} USING (file_id) GROUP BY file_id
"""

RESUMABLE_FILE_LOAD = f"SELECT file_id, line_no, {INCIDENT_COLUMNS} FROM {PARSED_FILES} WHERE reason IS NULL"
