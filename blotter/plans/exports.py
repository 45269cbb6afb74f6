"""Jobs that export incidents to external systems and rewrite them into evenly sized files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, octet_length, sha2

from blotter.operators.custom import Batches, write_to_sink
from blotter.sources import layout
from blotter.sources.folder_sink import FolderSink
from blotter.sources.hadoop_files import (
    SEQUENCE_FILE_INPUT,
    SEQUENCE_FILE_OUTPUT,
    read_key_values,
    write_key_values,
)
from blotter.sources.records import format_incident_line
from blotter.sources.tables import read_table
from blotter.sources.text_files import read_lines, write_exact_lines
from blotter.workspace import new_folder

SINK_COLUMNS = ("id", "iucr", "occurred_on", "description")


def export_incidents_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the incidents as headerless CSV in the loader's input format and return the written lines."""
    output_path = output_dir or new_folder(spark, "incident-csv")
    write_exact_lines(
        read_table(spark, data_dir, "incidents"),
        format_incident_line(),
        output_path,
        beginning="id",
    )
    return read_lines(spark, output_path).select("line_text")


def sequence_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the incidents to SequenceFiles as (id, tab-separated offence columns) pairs and read them back."""
    output_path = output_dir or new_folder(spark, "sequence-files")
    offence_cols = ["iucr", "primary_type", "description"]
    incidents = read_table(spark, data_dir, "incidents").fillna("", offence_cols)
    records = incidents.select(
        col("id").alias("record_key"),
        concat_ws("\t", *offence_cols).alias("record_value"),
    )
    write_key_values(records, output_path)
    return read_key_values(spark, output_path)


def archive_delivered_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key_type: str = "bigint",
    value_type: str = "binary",
    output_format: str = SEQUENCE_FILE_OUTPUT,
    input_format: str = SEQUENCE_FILE_INPUT,
) -> DataFrame:
    """Compact the small delivered files into a few key-value files and return each entry's size and hash as read back.

    The key is ``file_id`` and the value is the file's bytes. Both format arguments are Hadoop class names.
    """
    output_path = output_dir or new_folder(spark, "delivery-archive")
    files = read_table(spark, data_dir, "incident_files")
    records = files.select(
        col("file_id").cast(key_type), col("file_text").cast(value_type)
    )
    write_key_values(records, output_path, output_format)
    return read_key_values(
        spark, output_path, input_format, f"file_id {key_type}, content {value_type}"
    ).select(
        col("file_id").cast("long"),
        octet_length("content").cast("long").alias("n_bytes"),
        sha2("content", 256).alias("sha256"),
    )


def send_incidents(incidents: DataFrame, sink: Callable[[Batches], None]) -> None:
    """Write every incident to ``sink`` from the executors. The sink should use ``id`` as the record key."""
    write_to_sink(incidents.select(*SINK_COLUMNS), sink)


def send_incidents_to_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the incidents to a folder sink and return the sink's contents. The write is safe to retry."""
    incidents = read_table(spark, data_dir, "incidents")
    sink = FolderSink(
        spark,
        output_dir or new_folder(spark, "sink"),
        incidents.select(*SINK_COLUMNS).schema,
        key="id",
    )
    send_incidents(incidents, sink)
    return sink.read(spark)


def rebalance_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_files: int = 30
) -> DataFrame:
    """Rewrite the incidents into files of similar row count, verify them, and return each incident's file number."""
    incidents = read_table(spark, data_dir, "incidents")
    rebalanced = layout.rebalance(
        incidents, output_dir or new_folder(spark, "balanced-incidents"), n_files
    )
    return rebalanced.select("file_no", "id", "iucr")
