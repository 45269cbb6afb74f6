"""Streaming ingestion of raw incident lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, unhex, when
from pyspark.sql.streaming import StreamingQuery

from blotter.sources.loads import INCIDENT_LOAD, OUTCOME_COLUMN, Load
from blotter.sources.records import is_valid, parse_incident_lines, serialise_record
from blotter.sources.tables import read_table
from blotter.streaming.inputs import replaying
from blotter.streaming.outputs import start_query
from blotter.streaming.repeats import deduplicate_stream
from blotter.workspace import new_folder


def parse_and_deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Parse a stream of lines into load rows, deduplicating valid records and keeping every invalid line.

    Records are compared by a SHA-256 of their typed values, so quoting, the time of day and extra fields are
    ignored, and the state holds 32 bytes per record.
    """
    dedup_key = when(is_valid(), serialise_record()).otherwise(col("source_file"))
    records = INCIDENT_LOAD.sort_out(parse_incident_lines(lines)).withColumn(
        "digest", unhex(sha2(dedup_key, 256))
    )
    return deduplicate_stream(records, "digest", exempt=~is_valid()).drop("digest")


def append_records(
    records: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the output of ``parse_and_deduplicate_lines`` to the load in ``folder``.

    Spark's file sink commits each batch exactly once.
    """
    writer = (
        records.writeStream.format("parquet")
        .partitionBy(OUTCOME_COLUMN)
        .option("path", f"{folder}/load")
    )
    return start_query(
        records.sparkSession, writer, folder, trigger_interval, large_state=True
    )


def read_stream_load(spark: SparkSession, folder: str) -> Load:
    return INCIDENT_LOAD.read(spark, f"{folder}/load")


def stream_load_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw lines into the typed table as their files arrive, skipping records that are already loaded."""
    folder = output_dir or new_folder(spark, "live-load")
    lines = read_table(spark, data_dir, "incident_lines").select("line_text")
    with replaying(lines, output_dir, as_text=True) as replay:
        records = parse_and_deduplicate_lines(replay.stream())
        replay.run(lambda: append_records(records, folder))
    return read_stream_load(spark, folder).table()
