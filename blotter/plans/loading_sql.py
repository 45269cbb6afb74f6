"""DuckDB reference queries for the loading jobs."""

from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, StringType

from blotter.plans.populations_sql import INCIDENT_COLUMNS
from blotter.schemas import INCIDENTS

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_SPLIT_FIELDS = f"""
CASE WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN list_transform(
    regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
    lambda t: CASE WHEN starts_with(t, '"') THEN replace(t[2:-2], '""', '"') ELSE t END
) END"""

# SQL templates that parse a CSV field into each data type; @ is the placeholder for the raw text.
_CHECKED_PARSE_TEMPLATES = {
    DateType(): (
        "CASE WHEN regexp_full_match(@, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2])(:[0-5][0-9]){2} [AP]M') "
        "AND @[7:10] <> '0000' THEN try_strptime(@, '%m/%d/%Y %I:%M:%S %p')::DATE END"
    ),
    IntegerType(): "CASE WHEN regexp_full_match(@, '[+-]?[0-9]+') THEN try_cast(@ AS INTEGER) END",
    DoubleType(): (
        "CASE WHEN regexp_full_match(@, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') "
        "AND isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END"
    ),
}
_PARSE_TEMPLATES = {
    **_CHECKED_PARSE_TEMPLATES,
    BooleanType(): "starts_with(nullif(@, ''), 't')",
    StringType(): "nullif(@, '')",
}

_TYPED_COLUMNS = ", ".join(
    f"{_PARSE_TEMPLATES[field.dataType].replace('@', f'f[{index}]')} AS {field.name}"
    for index, field in enumerate(INCIDENTS, 1)
)
_MALFORMED_FIELD_NAMES = ", ".join(
    f"CASE WHEN f[{index}] <> '' AND {field.name} IS NULL THEN '{field.name}' END"
    for index, field in enumerate(INCIDENTS, 1)
    if field.dataType in _CHECKED_PARSE_TEMPLATES
)


def parsed_lines_sql(relation: str) -> str:
    """Build a subquery that adds the raw fields ``f``, typed columns, ``bad_fields`` and ``reason`` to ``relation``."""
    return f"""(
    SELECT *, CASE WHEN line_text = '' THEN 'blank' WHEN f IS NULL OR len(f) < 22 THEN 'bad_shape'
                   WHEN bad_fields IS NOT NULL THEN 'bad_value' END AS reason
    FROM (
        SELECT *, CASE WHEN len(f) >= 22 THEN nullif(concat_ws(',', {_MALFORMED_FIELD_NAMES}), '') END AS bad_fields
        FROM (SELECT *, {_TYPED_COLUMNS} FROM (SELECT *, unnest([{_SPLIT_FIELDS}]) AS f FROM {relation}))
    )
)"""


_PARSED_LINES = parsed_lines_sql("incident_lines")

LOAD_INCIDENTS = f"SELECT {INCIDENT_COLUMNS} FROM {_PARSED_LINES} WHERE reason IS NULL"

LOAD_CODES = f"""
SELECT replace(repeat('0', greatest(4 - length(f[1]), 0)) || f[1], ' ', '0') AS code, f[2] AS primary_description,
       f[3] AS secondary_description, starts_with(f[4], 'I') AS is_index
FROM (SELECT {_SPLIT_FIELDS} AS f FROM code_lines) WHERE len(f) >= 4
"""

VALIDATE_INCIDENT_LINES = f"SELECT line_id, export_id, reason, bad_fields FROM {_PARSED_LINES} WHERE reason IS NOT NULL"

PARSE_CSV_COLUMN = f"""
SELECT line_id, len(f)::INTEGER AS n_fields, f AS field_values FROM (SELECT line_id, {_SPLIT_FIELDS} AS f FROM incident_lines)
"""

SCAN_TEXT_LINES = "SELECT export_id, line_text, length(line_text)::INTEGER AS n_chars FROM incident_lines"
