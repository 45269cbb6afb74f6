"""Inventory and ingest the small files delivered to the landing folder."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sha2,
    when,
    xxhash64,
)

from blotter.operators.joins import lookup_join
from blotter.sources.commits import CommitLog
from blotter.sources.loads import DELIVERY_LOAD, OUTCOME_COLUMN, Load
from blotter.sources.records import is_valid, parse_incident_lines
from blotter.sources.tables import read_table, write_table
from blotter.sources.text_files import split_lines, repartition_lines
from blotter.sources.whole_files import read_whole_files, write_whole_files
from blotter.workspace import ScratchSpace, checkpoint, new_folder

FILES_PER_SUBFOLDER = 1000


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Split the delivered files into numbered lines, then parse and validate each line."""
    return parse_incident_lines(repartition_lines(split_lines(files, crlf=True)))


def split_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the delivered files into numbered lines at every line feed, dropping trailing empty lines."""
    return split_lines(read_table(spark, data_dir, "incident_files"))


def restore_deliveries(files: DataFrame, folder: str) -> None:
    """Write each archived delivery as ``<file_id>.csv``, hashed into subfolders to keep directory listings small."""
    num_subfolders = max(1, math.ceil(files.count() / FILES_PER_SUBFOLDER))
    path = format_string(
        "%s/%s.csv", pmod(xxhash64("file_id"), lit(num_subfolders)), "file_id"
    )
    write_whole_files(
        files.select(
            path.alias("path"), col("file_text").cast("binary").alias("content")
        ),
        folder,
    )


def build_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and SHA-256 of each ``<file_id>.csv``, and the lowest ``file_id`` with identical content."""
    digests = checkpoint(
        read_whole_files(spark, folder).select(
            regexp_extract("path", r"(-?\d+)\.csv\z", 1).cast("long").alias("file_id"),
            octet_length("content").cast("long").alias("n_bytes"),
            sha2("content", 256).alias("sha256"),
        )
    )
    digest_counts = digests.groupBy("sha256").agg(
        F.min("file_id").alias("first"), count("*").alias("copies")
    )
    duplicates = digest_counts.filter(col("copies") > 1).drop("copies")
    return lookup_join(digests, duplicates, ["sha256"], "left").select(
        *digests.columns, coalesce("first", "file_id").alias("first_file_id")
    )


def scan_whole_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the deliveries as files and build a manifest that identifies duplicates."""
    folder = output_dir or new_folder(spark, "deliveries")
    restore_deliveries(read_table(spark, data_dir, "incident_files"), folder)
    return build_file_manifest(spark, folder)


def strict_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each delivered file only if all its lines are valid, and return the validation result per file.

    Parsed rows from accepted files are written to ``incidents``. Rejected files are written in full to
    ``quarantine`` with their validation results. Lines are parsed once, into a staging table that both steps read.
    """
    output_dir = output_dir or new_folder(spark, "strict-load")
    files = read_table(spark, data_dir, "incident_files")
    with ScratchSpace(spark) as scratch:
        staged = DELIVERY_LOAD.write(parse_deliveries(files), scratch.new_path())
        validation_results = write_table(
            _summarise_file_validation(files, staged.lines), f"{output_dir}/verdicts"
        )
        rejected = validation_results.filter(~col("accepted")).drop("accepted")
        rows = lookup_join(
            staged.table(with_origin=True),
            rejected.select("file_id"),
            ["file_id"],
            "left_anti",
        )
        rows.write.parquet(f"{output_dir}/incidents")
    files.join(rejected, "file_id").write.parquet(f"{output_dir}/quarantine")
    return validation_results


def _summarise_file_validation(files: DataFrame, lines: DataFrame) -> DataFrame:
    line_stats = lines.groupBy("file_id").agg(
        count("*").alias("n_lines"),
        count("reason").alias("n_invalid"),
        F.min(when(~is_valid(), col("line_no"))).alias("first_invalid_line"),
    )
    file_stats = (
        files.select("file_id")
        .join(line_stats, "file_id", "left")
        .fillna(0, ["n_lines", "n_invalid"])
    )
    return file_stats.withColumn("accepted", col("n_invalid") == 0)


class DeliveryLoader:
    """Appends delivered files to a typed table exactly once, even across reruns and interruptions.

    Each run writes its rows, quarantined lines and file ids to one folder and commits that folder atomically,
    so the ledger of loaded files is always consistent with the data.
    """

    # Spark's readers ignore folders whose names start with an underscore.
    _LEDGER = "_files/ids"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = CommitLog(spark, path)

    def run(self, files: DataFrame) -> None:
        """Stage and commit the files that have not been loaded yet."""
        folder = self.stage(files)
        if folder:
            self.log.commit(folder, "load")

    def stage(self, files: DataFrame) -> str | None:
        """Write the new files' rows to an uncommitted folder. Return the folder, or None if there are no new files."""
        folder = self.log.new_folder()
        new_files = lookup_join(files, self.loaded_files(), ["file_id"], "left_anti")
        if new_files.isEmpty():
            return None
        DELIVERY_LOAD.sort_out(parse_deliveries(new_files)).write.partitionBy(
            OUTCOME_COLUMN
        ).parquet(folder)
        new_files.select("file_id").write.parquet(f"{folder}/{self._LEDGER}")
        return folder

    def loaded_files(self) -> DataFrame:
        """Return the ``file_id`` of every loaded file, including empty files."""
        ledger_paths = [
            f"{commit.folder}/{self._LEDGER}" for commit in self.log.commits()
        ]
        return self.spark.read.schema("file_id bigint").parquet(*ledger_paths)

    def read(self) -> Load:
        reader = self.spark.read.schema(DELIVERY_LOAD.schema)
        folders = [commit.folder for commit in self.log.commits()]
        if folders:
            reader = reader.option("basePath", self.log.data_path)
        return Load(DELIVERY_LOAD, reader.parquet(*folders))


def resumable_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally append new delivered files to the typed table in ``output_dir``, and return the table.

    Invalid lines are quarantined with their original line numbers. Rerun the job to resume after an interruption.
    """
    loader = DeliveryLoader(
        spark, output_dir or new_folder(spark, "delivered-incidents")
    )
    loader.run(read_table(spark, data_dir, "incident_files"))
    return loader.read().table(with_origin=True)
