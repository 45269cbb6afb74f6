"""A folder-backed sink for ``write_to_sink`` that tolerates retried writes."""

from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.sources.storage import qualify_uri, make_folder, get_arrow_filesystem

BYTES_PER_ROW_GROUP = 64 * 1024 * 1024


class FolderSink:
    """A sink that writes one Parquet file per call and deduplicates by ``key`` on read.

    Files stay hidden until complete, so readers never see a failed write. A retried write only
    adds duplicates of existing records.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str):
        make_folder(spark, folder)
        self.folder = folder
        self.uri = qualify_uri(spark, folder)
        self.schema = schema
        self.key = key

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> None:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        filesystem, root = get_arrow_filesystem(self.uri)
        file_name = f"delivery-{uuid4().hex}.parquet"
        with pq.ParquetWriter(
            f"{root}/.{file_name}", first_batch.schema, filesystem=filesystem
        ) as writer:
            for row_group in _iter_row_groups(chain([first_batch], batches)):
                writer.write_table(row_group)
        filesystem.move(f"{root}/.{file_name}", f"{root}/{file_name}")

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(self.schema)
            .parquet(self.folder)
            .dropDuplicates([self.key])
        )


def _iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BYTES_PER_ROW_GROUP:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
