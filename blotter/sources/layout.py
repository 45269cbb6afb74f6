"""Compact or rebalance a table's files and verify the result by row count and checksum."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64

from blotter.operators.grouping import total
from blotter.operators.joins import lookup_join
from blotter.operators.ordering import number_rows

ROWS_PER_FILE = 1_000_000


class RewriteError(RuntimeError):
    """Raised when a rewritten table's rows do not match the original."""


def compact(
    df: DataFrame, target: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Coalesce small files without a shuffle, targeting an average of ``rows_per_file`` rows per file.

    Returns the verified new table with each row's ``file_no``.
    """
    expected = fingerprint(df)
    num_files = max(1, -(-expected[0] // rows_per_file))
    return _rewrite_and_verify(df.coalesce(num_files), target, expected)


def rebalance(df: DataFrame, target: str, num_files: int) -> DataFrame:
    """Repartition rows round-robin into ``num_files`` evenly sized files, regardless of key skew.

    Returns the verified new table with each row's ``file_no``.
    """
    return _rewrite_and_verify(df.repartition(num_files), target, fingerprint(df))


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Return the row count and an order-independent checksum that detects missing, duplicated or modified rows."""
    return tuple(df.agg(*fingerprint_aggregates(df)).first())


def fingerprint_aggregates(df: DataFrame) -> list[Column]:
    """Return the aggregate expressions behind ``fingerprint``, for use with ``DataFrame.observe``."""
    return [count("*").alias("rows"), total(_row_hash(df.columns)).alias("checksum")]


def verify_written_files(df: DataFrame, expected: tuple[int, int]) -> DataFrame:
    """Verify a file-backed DataFrame against a ``fingerprint`` and number its non-empty files as ``file_no``."""
    with_file_name = df.withColumn("_file", col("_metadata.file_name"))
    file_stats = with_file_name.groupBy("_file").agg(
        count("*").alias("n"), F.sum(_row_hash(df.columns)).alias("sum")
    )
    numbered_files = number_rows(file_stats, ["_file"])
    actual = tuple(numbered_files.agg(total("n"), total("sum")).first())
    if actual != expected:
        raise RewriteError(
            f"Expected the row count and checksum {expected}, but found {actual}."
        )
    file_numbers = numbered_files.select(
        "_file", col("row_no").cast("int").alias("file_no")
    )
    return lookup_join(with_file_name, file_numbers, ["_file"]).select(
        "file_no", *df.columns
    )


def _rewrite_and_verify(
    df: DataFrame, target: str, expected: tuple[int, int]
) -> DataFrame:
    df.write.option("maxRecordsPerFile", 0).parquet(target)
    return verify_written_files(
        df.sparkSession.read.schema(df.schema).parquet(target), expected
    )


def _row_hash(columns: list[str]) -> Column:
    # xxhash64 skips nulls, so also hash each column's null flag. Cast to decimal so the sum does not overflow.
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(20, 0)")
