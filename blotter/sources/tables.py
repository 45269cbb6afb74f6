"""Read and write Parquet tables, and create small DataFrames from Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter import schemas

TABLE_SCHEMAS = {
    "incidents": schemas.INCIDENTS,
    "offence_codes": schemas.OFFENCE_CODES,
    "incident_lines": schemas.INCIDENT_LINES,
    "incident_files": schemas.INCIDENT_FILES,
    "code_lines": schemas.CODE_LINES,
    "incident_updates": schemas.INCIDENT_UPDATES,
    "street_blocks": schemas.STREET_BLOCKS,
    "stations": schemas.STATIONS,
    "pending_reports": schemas.PENDING_REPORTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow gives Spark size statistics and avoids Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
