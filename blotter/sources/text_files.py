"""Read and write text files as DataFrames of lines, and split file contents into lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    endswith,
    floor,
    left,
    length,
    lit,
    nullif,
    posexplode,
    replace,
    rtrim,
    split,
    startswith,
    when,
)

from blotter.session import get_shuffle_partitions
from blotter.sources import storage

LINES_PER_CHUNK = 1024
_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a folder, as one ``(source_file, line_text)`` row per line.

    Large files are split across tasks. A byte order mark (BOM) at the start of a file is stripped.
    """
    return as_lines(spark.read.text(path, lineSep="\n", recursiveFileLookup=True))


def as_lines(text_df: DataFrame) -> DataFrame:
    """Select ``(source_file, line_text)`` from a batch or streaming text source, stripping the CR of CRLF endings."""
    return text_df.select(
        col("_metadata.file_path").alias("source_file"),
        _strip_trailing_cr("value").alias("line_text"),
    )


def write_lines(df: DataFrame, line_col: Column | str, folder: str) -> None:
    """Write one UTF-8 line per row to a new folder. Reading the files in name order preserves the row order."""
    df.select(line_col).write.text(folder)


def write_exact_lines(
    df: DataFrame,
    line_col: Column | str,
    folder: str,
    partition_cols: Sequence[str] = (),
    beginning: str | None = None,
) -> None:
    """Write unordered lines, partitioned by ``partition_cols``, so that they round-trip through ``read_lines``.

    A line that starts with a BOM would lose it at the start of a file, so it is written to its own file with an extra
    BOM prepended. If ``line_col`` is expensive to compute, set ``beginning`` to the column holding the line's prefix.
    """
    bom = lit(_BYTE_ORDER_MARK)
    starts_with_bom = startswith(beginning or line_col, bom).eqNullSafe(True)
    df.filter(~starts_with_bom).select(*partition_cols, line_col).write.partitionBy(
        *partition_cols
    ).text(folder)
    bom_lines = df.filter(starts_with_bom).select(
        *partition_cols, concat(bom, line_col)
    )
    bom_lines.write.mode("append").option("maxRecordsPerFile", 1).partitionBy(
        *partition_cols
    ).text(folder)


def write_text_file(df: DataFrame, line_col: str, order_col: str, path: str) -> None:
    """Write sorted lines to a single file. Intended for small outputs that require one, such as the code file."""
    folder, _, name = path.rpartition("/")
    staging_dir = f"{folder}/_staging-{name}"
    write_lines(
        df.repartition(1).sortWithinPartitions(order_col), line_col, staging_dir
    )
    (part_file,) = storage.list_names(df.sparkSession, staging_dir)
    storage.publish(df.sparkSession, f"{staging_dir}/{part_file}", path)


def split_lines(files: DataFrame, crlf: bool = False) -> DataFrame:
    """Split each ``file_text`` into ``(file_id, line_no, line_text)`` rows, dropping trailing empty lines.

    Lines are delimited by LF. A preceding CR is kept in the line unless ``crlf`` is set.
    """
    text = replace("file_text", lit("\r\n"), lit("\n")) if crlf else col("file_text")
    line_array = split(nullif(rtrim(text, lit("\n")), lit("")), "\n")
    lines = files.select(
        "file_id", posexplode(line_array).alias("position", "line_text")
    )
    return lines.select("file_id", (col("position") + 1).alias("line_no"), "line_text")


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Repartition numbered lines in small chunks, so that a large file is not parsed by a single task.

    The partition count is explicit because Spark would size partitions by compressed bytes rather than parsing cost.
    """
    return lines.repartition(
        get_shuffle_partitions(lines.sparkSession),
        "file_id",
        floor(col("line_no") / LINES_PER_CHUNK),
    )


def ensure_min_parallelism(lines: DataFrame) -> DataFrame:
    """Repartition if the scan would use fewer than half of the cores, as happens with a few compressed files.

    Parsing is far more expensive than the shuffle. A scan with enough splits is returned unchanged.
    """
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(num_cores)
        if 2 * lines.rdd.getNumPartitions() < num_cores
        else lines
    )


def _strip_trailing_cr(line_col: str) -> Column:
    return when(
        endswith(line_col, lit("\r")), left(line_col, length(line_col) - 1)
    ).otherwise(col(line_col))
