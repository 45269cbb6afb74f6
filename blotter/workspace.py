"""Shared storage for checkpoints and intermediate tables, so that they survive executor loss."""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from blotter.session import is_local, scoped_settings
from blotter.sources import storage
from blotter.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are no longer needed once a table is written. By default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    Only a local session, whose tasks share one disk, falls back to a temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="blotter-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint directory and return it with its lineage truncated."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class ScratchSpace:
    """Temporary storage for tables that are only needed inside a ``with`` block.

    Creates a uniquely named folder on entry and deletes only that folder on exit. Any result used after the block
    must be checkpointed or written out before the block ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __enter__(self) -> Self:
        self._own_folder = new_folder(self._spark, "scratch")
        storage.make_folder(self._spark, self._own_folder)
        return self

    def __exit__(self, *exc_info) -> None:
        filesystem, scratch_path = storage.get_hadoop_filesystem(
            self._spark, self._own_folder
        )
        filesystem.delete(scratch_path, True)

    def new_path(self) -> str:
        return f"{self._own_folder}/{uuid4().hex}"

    def table(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet, which is smaller and faster than ``checkpoint`` for large, reused data."""
        with scoped_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            return write_table(df, self.new_path())
