"""Streaming file sources, and utilities for replaying a stored table as a stream."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from blotter.sources import storage
from blotter.sources.layout import fingerprint, fingerprint_aggregates
from blotter.sources.text_files import as_lines, write_exact_lines
from blotter.workspace import ScratchSpace

# A backlog larger than this is split across several micro-batches.
MAX_BYTES_PER_BATCH = 256 * 1024**3
REPLAY_WAVES = 3

# By default Spark skips files more than a week older than the newest it has seen, and moving a file keeps its mtime.
_UNLIMITED_FILE_AGE = "1000000d"


class SourceChangedError(RuntimeError):
    """Raised when resuming a replay whose source data has changed."""


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream rows from the Parquet files that arrive under a folder."""
    return _create_file_stream_reader(spark).schema(schema).parquet(folder)


def read_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``(source_file, line_text)`` rows from the text files that arrive under a folder."""
    return as_lines(_create_file_stream_reader(spark).text(folder, lineSep="\n"))


def _create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH,
        maxFileAge=_UNLIMITED_FILE_AGE,
    )


class TableReplay:
    """Backfills a streaming job's output by replaying a stored table through the ``inbox`` folder.

    Rows arrive unordered, in chunks called waves. For each wave the job resumes from its checkpoint and stops once
    it has caught up, like a scheduled job. An interrupted replay can be resumed, but only with the same source rows:
    any data added later must arrive as files in ``inbox``.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        as_text: bool = False,
        num_waves: int = REPLAY_WAVES,
    ):
        self.spark = rows.sparkSession
        self.schema = rows.schema
        self.inbox = f"{folder}/inbox"
        self._as_text = as_text
        self._waiting = f"{folder}/waiting"
        storage.make_folder(self.spark, self.inbox)
        if not storage.exists(self.spark, self._waiting):
            staging_dir = f"{folder}/staging-{uuid4().hex}"
            observation = Observation()
            observed_rows = rows.observe(observation, *fingerprint_aggregates(rows))
            rows_with_wave = observed_rows.withColumn(
                "wave", pmod(monotonically_increasing_id(), lit(num_waves))
            )
            if as_text:
                write_exact_lines(rows_with_wave, "line_text", staging_dir, ["wave"])
            else:
                rows_with_wave.write.partitionBy("wave").parquet(staging_dir)
            storage.write_text(
                self.spark,
                f"{staging_dir}/_source",
                str(tuple(observation.get.values())),
            )
            storage.publish(self.spark, staging_dir, self._waiting)
        elif storage.read_text(self.spark, f"{self._waiting}/_source") != str(
            fingerprint(rows)
        ):
            raise SourceChangedError(
                f"The source has changed since it was replayed into {folder}. Use a new folder."
            )

    def stream(self) -> DataFrame:
        """Return the replayed rows as a stream. With ``as_text``, their ``line_text`` is read from text files."""
        if self._as_text:
            return read_line_stream(self.spark, self.inbox)
        return read_parquet_stream(self.spark, self.inbox, self.schema)

    def run(self, start_query: Callable[[], StreamingQuery]) -> None:
        pending_waves = storage.list_names(self.spark, self._waiting)
        if not pending_waves:
            start_query().awaitTermination()
        for wave in pending_waves:
            storage.publish(
                self.spark, f"{self._waiting}/{wave}", f"{self.inbox}/{wave}"
            )
            start_query().awaitTermination()


@contextmanager
def replaying(
    rows: DataFrame, folder: str | None, as_text: bool = False
) -> Iterator[TableReplay]:
    """Yield a replay that can be resumed from ``folder``. Without a folder, the staged rows are deleted on exit."""
    with ScratchSpace(rows.sparkSession) as scratch:
        yield TableReplay(rows, folder or scratch.new_path(), as_text)
