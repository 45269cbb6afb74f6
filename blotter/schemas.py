"""Explicit table schemas. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def nullable_fields(**types: DataType) -> list[StructField]:
    """Build nullable fields in argument order."""
    return [StructField(name, data_type) for name, data_type in types.items()]


# Incident fields, in the column order of the CSV exports.
INCIDENTS = StructType(
    nullable_fields(
        id=StringType(),
        case_number=StringType(),
        occurred_on=DateType(),
        block=StringType(),
        iucr=StringType(),
        primary_type=StringType(),
        description=StringType(),
        location_description=StringType(),
        arrest=BooleanType(),
        domestic=BooleanType(),
        beat=StringType(),
        district=StringType(),
        ward=IntegerType(),
        community_area=IntegerType(),
        fbi_code=StringType(),
        x_coordinate=IntegerType(),
        y_coordinate=IntegerType(),
        occurred_year=IntegerType(),
        updated_on=DateType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        location_text=StringType(),
    )
)

# Offence code fields, in the column order of the code file.
OFFENCE_CODES = StructType(
    nullable_fields(
        code=StringType(),
        primary_description=StringType(),
        secondary_description=StringType(),
        is_index=BooleanType(),
    )
)

INCIDENT_UPDATES = StructType(
    [
        *nullable_fields(delivery_id=LongType(), received_at=TimestampNTZType()),
        *INCIDENTS,
    ]
)
INCIDENT_VERSIONS = StructType([*INCIDENTS, *nullable_fields(delivery_id=LongType())])
INCIDENT_LINES = StructType(
    nullable_fields(line_id=LongType(), export_id=LongType(), line_text=StringType())
)
INCIDENT_FILES = StructType(
    nullable_fields(
        file_id=LongType(), delivered_at=TimestampNTZType(), file_text=StringType()
    )
)
CODE_LINES = StructType(nullable_fields(line_no=LongType(), line_text=StringType()))
STREET_BLOCKS = StructType(
    nullable_fields(
        block=StringType(),
        land_use=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
    )
)
STATIONS = StructType(
    nullable_fields(
        station_id=LongType(),
        station_name=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
    )
)
PENDING_REPORTS = StructType(
    nullable_fields(report_id=LongType())
    + [
        INCIDENTS[name]
        for name in ("occurred_on", "iucr", "x_coordinate", "y_coordinate")
    ]
)
