"""Parse, validate and format incident and offence code CSV lines.

The parsers preserve their input columns and add the typed fields and a rejection ``reason``. The reason is null for
a valid line, and otherwise ``blank``, ``bad_shape`` (malformed quoting or too few fields) or ``bad_value``. Extra
trailing fields are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat_ws,
    date_format,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
)

from blotter.functions.delimited import join_fields, quote_field, split_fields
from blotter.functions.geo import ROW_POINT, is_finite
from blotter.functions.parsing import (
    INDEX_PREFIX,
    empty_to_null,
    pad_code,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_hour,
    parse_integer,
)
from blotter.schemas import INCIDENTS, OFFENCE_CODES

# Parsers for types that can fail to parse. Any text is a valid string or flag.
_CHECKED_PARSERS = {
    DateType(): parse_date,
    IntegerType(): parse_integer,
    DoubleType(): parse_decimal,
}
_PARSERS = {
    **_CHECKED_PARSERS,
    BooleanType(): lambda text: parse_flag(empty_to_null(text)),
    StringType(): empty_to_null,
}


def parse_incident_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each ``line_text`` as an incident. Empty fields become null.

    Also adds ``bad_fields``, the comma-separated names of the malformed fields in a ``bad_value`` line, and
    ``occurred_hour``, which is not stored in the incident table.
    """
    fields = col("_fields")
    raw_values = {
        name: get(fields, position) for position, name in enumerate(INCIDENTS.names)
    }
    parsed_values = {
        field.name: _PARSERS[field.dataType](raw_values[field.name])
        for field in INCIDENTS
    }
    checked_columns = [
        field.name for field in INCIDENTS if field.dataType in _CHECKED_PARSERS
    ]
    malformed_fields = [
        when(isnull(name) & (raw_values[name] != ""), name) for name in checked_columns
    ]
    has_all_fields = array_size(fields) >= len(INCIDENTS)
    return (
        lines.withColumn("_fields", _evaluate_once(split_fields("line_text")))
        .withColumns(
            {**parsed_values, "occurred_hour": parse_hour(raw_values["occurred_on"])}
        )
        .withColumn(
            "bad_fields",
            _evaluate_once(when(has_all_fields, concat_ws(",", *malformed_fields))),
        )
        .withColumn("bad_fields", empty_to_null(col("bad_fields")))
        .withColumn(
            "reason",
            _rejection_reason(
                has_all_fields, when(isnotnull("bad_fields"), "bad_value")
            ),
        )
        .drop("_fields")
    )


def parse_code_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each ``line_text`` as an offence code. Valid lines have no null fields."""
    code, primary_desc, secondary_desc, index_flag = (
        get("_fields", position) for position in range(len(OFFENCE_CODES))
    )
    parsed_values = dict(
        zip(
            OFFENCE_CODES.names,
            (
                pad_code(code),
                primary_desc,
                secondary_desc,
                parse_flag(index_flag, INDEX_PREFIX),
            ),
        )
    )
    return (
        lines.withColumn("_fields", _evaluate_once(split_fields("line_text")))
        .withColumns(parsed_values)
        .withColumn(
            "reason",
            _rejection_reason(array_size("_fields") >= len(OFFENCE_CODES), lit(None)),
        )
        .drop("_fields")
    )


def is_valid() -> Column:
    return isnull("reason")


def serialise_record() -> Column:
    """Serialise an incident to canonical JSON.

    Two incidents produce the same string if and only if all fields are equal, with null equal to null and NaN to NaN.
    """
    # Adding zero normalises -0.0 to 0.0, so equal values serialise identically.
    values = [
        (col(name) + 0.0).alias(name) if name in ROW_POINT else name
        for name in INCIDENTS.names
    ]
    return to_json(struct(*values))


def _rejection_reason(has_all_fields: Column, value_error: Column) -> Column:
    return (
        when(col("line_text") == "", "blank")
        .when(has_all_fields, value_error)
        .otherwise("bad_shape")
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Catalyst does not inline it into every filter that uses it."""
    return explode(array(expr))


def format_incident_line() -> Column:
    """Format an incident as a CSV export line that ``parse_incident_lines`` can read back."""
    return join_fields(*map(_format_field, INCIDENTS))


def _format_field(field: StructField) -> Column:
    if field.dataType == StringType():
        return quote_field(field.name)
    if field.dataType == DateType():
        return date_format(field.name, "MM/dd/yyyy '12:00:00 AM'")
    text = col(field.name).cast("string")
    return when(is_finite(field.name), text) if field.dataType == DoubleType() else text
