"""Helpers for reading corpus tables and building the keys that join results back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from blotter.sources import storage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# Spark's minimum file split size.
_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning it if it is too small to provide one split per core."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if storage.get_size_bytes(spark, path) < n_cores * _SPLIT_BYTES
        else df
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``(doc_id, text)`` to avoid name collisions with an operator's internal columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def document_key() -> Column:
    """Build a composite document key that tolerates null or duplicate ids. The struct makes joins null-safe."""
    text_hash = xxhash64(col("text").cast("string"))
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    ).alias("key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``(key, text)`` for each row."""
    return select_texts(docs).select(document_key(), "text")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(key, row)``, nesting all input columns in ``row`` to avoid collisions; ``row.*`` restores them."""
    return docs.select(document_key(), struct("*").alias("row"))
