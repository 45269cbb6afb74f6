"""Read and write folders of many small files, with one row per file."""

from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace

from blotter.operators.custom import write_to_sink
from blotter.session import get_shuffle_partitions
from blotter.sources.storage import (
    exists,
    qualify_uri,
    is_hidden,
    make_folder,
    get_arrow_filesystem,
)
from blotter.sources.tables import table_from_rows

# Spark estimates the cost of opening a file at 4 MB, so a split holds at most 32 files however small they are.
_SPLITS_PER_TASK = 32


def write_whole_files(files: DataFrame, folder: str) -> None:
    """Write each row's binary ``content`` verbatim to its relative ``path`` under a new folder.

    Each file is staged and renamed once complete, so a failed or duplicate task leaves no partial output file.
    """
    if exists(files.sparkSession, folder):
        raise FileExistsError(folder)
    make_folder(files.sparkSession, folder)
    uri = qualify_uri(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        filesystem, root = get_arrow_filesystem(uri)
        created_dirs = set()
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if not all(part and not is_hidden(part) for part in path.split("/")):
                    raise ValueError(
                        f"{path!r} is not a relative path of visible names."
                    )
                parent = f"{root}/{path}".rpartition("/")[0]
                if parent not in created_dirs:
                    filesystem.create_dir(parent)
                    created_dirs.add(parent)
                staging_path = f"{parent}/.{uuid4().hex}"
                with filesystem.open_output_stream(staging_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(staging_path, f"{root}/{path}")

    write_to_sink(files.select("path", "content"), write_partition)


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under ``folder`` as a ``(path, content)`` row, with the path relative to the folder.

    Spark's file sources skip empty files, so those are listed separately on the executors.
    """
    uri = qualify_uri(spark, folder)
    depth = len([part for part in uri.split("/") if part])
    relative_path = regexp_replace("path", rf"\A(?:[^/]++/++){{{depth}}}", "").alias(
        "path"
    )
    non_empty_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        non_empty_files.rdd.getNumPartitions() // _SPLITS_PER_TASK,
    )
    empty_files = _list_empty_files(spark, uri).withColumn("content", lit(b""))
    return (
        non_empty_files.coalesce(num_tasks)
        .select(relative_path, "content")
        .unionByName(empty_files)
    )


def _list_empty_files(spark: SparkSession, uri: str) -> DataFrame:
    """List the empty files under ``uri``. One task lists the root, then its subfolders are listed in parallel."""
    schema = "path string, is_file boolean"
    return (
        table_from_rows(spark, [("", False)], schema)
        .mapInArrow(partial(_expand_folders, uri, False), schema)
        .repartition(get_shuffle_partitions(spark), "path")
        .mapInArrow(partial(_expand_folders, uri, True), schema)
        .filter("is_file")
        .select("path")
    )


def _expand_folders(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through, and replace each folder entry with its empty files and subfolders."""
    filesystem, root = get_arrow_filesystem(uri)
    for batch in batches:
        yield batch.filter(batch["is_file"])
        for folder in (
            entry["path"] for entry in batch.to_pylist() if not entry["is_file"]
        ):
            listing = filesystem.get_file_info(
                FileSelector(f"{root}/{folder}", recursive=recursive)
            )
            entries = [
                {"path": info.path[len(root) :].lstrip("/"), "is_file": info.is_file}
                for info in listing
                if not info.size
            ]
            visible_entries = [
                entry
                for entry in entries
                if not any(map(is_hidden, entry["path"].split("/")))
            ]
            yield pa.RecordBatch.from_pylist(visible_entries, batch.schema)
