"""Start streaming queries that incrementally update a stored table and resume from a checkpoint."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.session import scoped_settings, get_shuffle_partitions
from blotter.sources.keyed_table import UPSERTS_PER_BUCKET, KeyedTable

# Keep unbounded state on disk in RocksDB, and write only its changelog to the checkpoint.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    every: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in ``folder``, next to its output.

    With a trigger interval such as ``every="1 minute"`` it keeps running; otherwise it stops once it has caught up.
    """
    settings = {"spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))}
    if large_state:
        settings |= _LARGE_STATE_SETTINGS
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session's settings when it starts.
    with _query_start_lock, scoped_settings(spark, settings):
        return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def apply_batches(
    stream: DataFrame,
    table: KeyedTable,
    apply_batch: Callable[[KeyedTable, DataFrame, str], None],
    every: str | None = None,
    large_state: bool = False,
    upserts_per_bucket: int = UPSERTS_PER_BUCKET,
) -> StreamingQuery:
    """Call ``apply_batch(table, batch_df, label)`` on each micro-batch's new or updated rows, compacting as needed.

    ``apply_batch`` must be idempotent: after a restart, the last batch may be retried with the same label. A bucket
    is compacted once much of it has changed, or ``upserts_per_bucket`` batches have modified it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch(table, batch_df, f"batch-{batch_id}")
        table.compact(upserts_per_bucket)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return start_query(stream.sparkSession, writer, table.log.path, every, large_state)


def upsert_aggregates(
    aggregates: DataFrame,
    table: KeyedTable,
    every: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Upsert the groups updated by each micro-batch. Retries are idempotent because they write the same totals."""
    return apply_batches(aggregates, table, KeyedTable.upsert, every, large_state)
