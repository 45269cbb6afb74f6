"""Jobs that load and validate the bulk exports: the incident lines and the offence code file.

The raw lines are archived in tables. File-based jobs first restore the source files from those tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, length, regexp_extract

from blotter.functions.delimited import split_fields
from blotter.sources.loads import load_code_csv, load_incident_csv
from blotter.sources.records import is_valid, parse_incident_lines
from blotter.sources.tables import read_table, write_table
from blotter.sources.text_files import (
    read_lines,
    ensure_min_parallelism,
    write_exact_lines,
    write_text_file,
)
from blotter.workspace import ScratchSpace, new_folder


def restore_exports(lines: DataFrame, output_dir: str) -> None:
    """Write archived incident lines as text, partitioned by ``export_id``. Large exports span several files."""
    write_exact_lines(
        lines.hint("rebalance", "export_id"), "line_text", output_dir, ["export_id"]
    )


def restore_code_file(lines: DataFrame, file_path: str) -> None:
    """Write the archived code lines to a single file in their original order."""
    write_text_file(lines, "line_text", "line_no", file_path)


def load_incidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the exported incident CSV files into the typed table, quarantining invalid lines unless ``strict``."""
    with ScratchSpace(spark) as scratch:
        exports_dir = scratch.new_path()
        restore_exports(read_table(spark, data_dir, "incident_lines"), exports_dir)
        return load_incident_csv(
            spark, exports_dir, output_dir or new_folder(spark, "incidents"), strict
        ).table()


def load_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the code file into the code table, with padded codes, quarantining invalid lines unless ``strict``."""
    with ScratchSpace(spark) as scratch:
        file_path = f"{scratch.new_path()}/iucr.csv"
        restore_code_file(read_table(spark, data_dir, "code_lines"), file_path)
        return load_code_csv(
            spark, file_path, output_dir or new_folder(spark, "codes"), strict
        ).table()


def validate_incident_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid raw lines unchanged to a quarantine table and return their validation errors."""
    lines = ensure_min_parallelism(read_table(spark, data_dir, "incident_lines"))
    invalid_lines = parse_incident_lines(lines).filter(~is_valid())
    quarantine = invalid_lines.select(
        "line_id", "export_id", "reason", "bad_fields", "line_text"
    )
    return write_table(quarantine, output_dir or new_folder(spark, "quarantine")).drop(
        "line_text"
    )


def parse_csv_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw line into any number of CSV fields. The field count and values are null for malformed quoting."""
    lines = ensure_min_parallelism(read_table(spark, data_dir, "incident_lines"))
    parsed = lines.withColumn("field_values", split_fields("line_text"))
    return parsed.select(
        "line_id", array_size("field_values").alias("n_fields"), "field_values"
    )


def scan_text_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the exports as text files and read them back, returning each line with its export id and length."""
    exports_dir = output_dir or new_folder(spark, "exports")
    restore_exports(read_table(spark, data_dir, "incident_lines"), exports_dir)
    export_id = regexp_extract("source_file", r"/export_id=(-?\d+)/[^/]*\z", 1).cast(
        "long"
    )
    return read_lines(spark, exports_dir).select(
        export_id.alias("export_id"), "line_text", length("line_text").alias("n_chars")
    )
