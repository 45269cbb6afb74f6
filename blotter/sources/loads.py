"""Load CSV files into typed tables and quarantine invalid lines.

Each load writes one Parquet folder with the partitions ``outcome=loaded`` and ``outcome=quarantined``. Both are
written in a single pass and committed together, so every input line ends up in exactly one of them.
"""

from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, format_string, isnull, when
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from blotter.schemas import INCIDENTS, OFFENCE_CODES, nullable_fields
from blotter.sources.records import is_valid, parse_code_lines, parse_incident_lines
from blotter.sources.text_files import read_lines, ensure_min_parallelism

OUTCOME_COLUMN = "outcome"
LOADED = "loaded"
QUARANTINED = "quarantined"


class InvalidLineError(ValueError):
    """Raised when a strict load encounters an invalid line."""


@dataclass(frozen=True)
class LoadLayout:
    """The output columns of a load: source lineage, typed record fields and validation error details."""

    origin: StructType
    record: StructType
    faults: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        string_fields = dict.fromkeys([*self.faults, OUTCOME_COLUMN], StringType())
        return StructType(
            [*self.origin, *self.record, *nullable_fields(**string_fields)]
        )

    def sort_out(self, parsed: DataFrame) -> DataFrame:
        """Tag each parsed line as loaded or quarantined, keeping the raw text only for quarantined lines."""
        outcome = when(is_valid(), LOADED).otherwise(QUARANTINED)
        quarantined_text = when(~is_valid(), col("line_text"))
        return parsed.withColumns(
            {OUTCOME_COLUMN: outcome, "line_text": quarantined_text}
        ).select(*self.schema.names)

    def write(self, parsed: DataFrame, path: str) -> "Load":
        self.sort_out(parsed).write.partitionBy(OUTCOME_COLUMN).parquet(path)
        return self.read(parsed.sparkSession, path)

    def read(self, spark: SparkSession, path: str) -> "Load":
        return Load(self, spark.read.schema(self.schema).parquet(path))


@dataclass(frozen=True)
class Load:
    """The stored result of a load."""

    layout: LoadLayout
    lines: DataFrame

    def table(self, with_origin: bool = False) -> DataFrame:
        """Return the typed records parsed from valid lines."""
        origin_columns = self.layout.origin.names if with_origin else []
        return self.lines.filter(col(OUTCOME_COLUMN) == LOADED).select(
            *origin_columns, *self.layout.record.names
        )

    def quarantine(self) -> DataFrame:
        """Return the raw invalid lines with their origin and rejection reason."""
        return self.lines.filter(col(OUTCOME_COLUMN) == QUARANTINED).select(
            *self.layout.origin.names, *self.layout.faults
        )


_SOURCE_FILE_SCHEMA = StructType(nullable_fields(source_file=StringType()))
_FILE_AND_LINE_SCHEMA = StructType(
    nullable_fields(file_id=LongType(), line_no=IntegerType())
)

CODE_LOAD = LoadLayout(_SOURCE_FILE_SCHEMA, OFFENCE_CODES, ("line_text", "reason"))
INCIDENT_LOAD = LoadLayout(
    _SOURCE_FILE_SCHEMA, INCIDENTS, ("line_text", "reason", "bad_fields")
)
DELIVERY_LOAD = LoadLayout(_FILE_AND_LINE_SCHEMA, INCIDENTS, INCIDENT_LOAD.faults)


def load_incident_csv(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> Load:
    """Load a file or folder of headerless incident CSV into the new folder ``target``.

    Every field of every line is validated. A strict load raises ``InvalidLineError`` on the first invalid line
    and writes nothing.
    """
    return _write_load(
        INCIDENT_LOAD,
        parse_incident_lines(ensure_min_parallelism(read_lines(spark, source))),
        target,
        strict,
    )


def load_code_csv(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> Load:
    """Load the headerless offence code file into the new folder ``target``, like ``load_incident_csv``."""
    return _write_load(
        CODE_LOAD, parse_code_lines(read_lines(spark, source)), target, strict
    )


def _write_load(
    layout: LoadLayout, parsed: DataFrame, target: str, strict: bool
) -> Load:
    if not strict:
        return layout.write(parsed, target)
    error_message = format_string(
        "Invalid line (%s) in %s: %s", "reason", "source_file", "line_text"
    )
    try:
        return layout.write(
            parsed.filter(isnull(assert_true(is_valid(), error_message))), target
        )
    except PySparkException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise InvalidLineError(error.getMessageParameters()["errorMessage"]) from error
