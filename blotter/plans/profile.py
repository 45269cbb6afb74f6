"""Data profiling for the incident table: row counts, nulls, key skew and word frequencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    max_by,
    posexplode_outer,
    size,
    try_divide,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField

from blotter.functions.text import format_count_line, words
from blotter.operators.grouping import count_by, total
from blotter.operators.ordering import number_rows
from blotter.sources.tables import read_table, read_tables, table_from_rows
from blotter.sources.text_files import write_lines
from blotter.workspace import new_folder

KEY_COLUMNS = ("iucr", "block", "district", "case_number")


def count_table_rows(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one row with ``n_incidents``, ``n_codes`` and ``n_index_codes``; counts include duplicates."""
    counts = incidents.agg(count("*").alias("n_incidents")).unionByName(
        codes.agg(
            count("*").alias("n_codes"), count_if("is_index").alias("n_index_codes")
        ),
        allowMissingColumns=True,
    )
    return counts.agg(*(F.sum(name).alias(name) for name in counts.columns))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incidents, offence codes and index codes."""
    return count_table_rows(*read_tables(spark, data_dir, "incidents", "offence_codes"))


def code_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incidents per offence code, rarest first, also written as ``code = count`` lines in that order."""
    counts = count_by(read_table(spark, data_dir, "incidents"), "iucr")
    ranked = number_rows(counts, ["n", "iucr"]).withColumn(
        "report_line", format_count_line("iucr")
    )
    write_lines(
        ranked, "report_line", output_dir or new_folder(spark, "code-frequencies")
    )
    return ranked


def filter_index_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code table rows that are flagged as index offences."""
    return read_table(spark, data_dir, "offence_codes").filter("is_index")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and exact distinct count of every incident column.

    The table is unpivoted to long format and counted once, which is much cheaper than one distinct aggregate
    per column.
    """
    incidents = read_table(spark, data_dir, "incidents")
    unpivoted = incidents.selectExpr(
        f"stack({len(incidents.columns)}, {', '.join(map(_column_value_sql, incidents.schema))}) "
        "AS (column_name, text, number)"
    )
    is_null = isnull("text") & isnull("number")
    profile = (
        count_by(unpivoted, "column_name", "text", "number")
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            total(when(is_null, col("n"))).alias("n_null"),
            count_if(~is_null).alias("n_distinct"),
        )
    )
    return _fill_missing_report_rows(profile, "column_name", incidents.columns).fillna(
        0
    )


def _column_value_sql(field: StructField) -> str:
    """Build the ``stack`` arguments for a column: its name and its value as either a string or a double.

    A double represents epoch days, booleans and 32-bit integers exactly.
    """
    if field.dataType == StringType():
        return f"'{field.name}', {field.name}, NULL"
    numeric_expr = (
        f"unix_date({field.name})" if field.dataType == DateType() else field.name
    )
    return f"'{field.name}', NULL, CAST({numeric_expr} AS DOUBLE)"


def key_skew_report(
    spark: SparkSession, data_dir: str, key_columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Measure the data skew of each join or grouping key, to identify hot keys that need splitting.

    The statistics come from a histogram of group sizes. N rows produce at most about sqrt(2N) distinct sizes, so
    the exact median can be computed without sorting the keys.
    """
    unpivoted = read_table(spark, data_dir, "incidents").unpivot(
        [], list(key_columns), "key_column", "value"
    )
    group_size = when(isnotnull("value"), col("n")).alias("size")
    histogram = (
        count_by(unpivoted, "key_column", "value")
        .groupBy("key_column", group_size)
        .agg(
            count("value").alias("keys"),
            F.sum("n").alias("rows"),
            F.min("value").alias("first_value"),
        )
    )
    key_window = Window.partitionBy("key_column")
    at_or_above_median = F.sum("keys").over(key_window.orderBy("size")) * 2 >= F.sum(
        "keys"
    ).over(key_window)
    report = (
        histogram.withColumn("past_middle", at_or_above_median)
        .groupBy("key_column")
        .agg(
            _count_rows_where(isnull("size")).alias("n_null"),
            F.sum("keys").alias("n_keys"),
            max_by("first_value", "size").alias("top_value"),
            F.max("size").alias("top_rows"),
            F.min(when(col("past_middle"), col("size"))).alias("median_rows"),
            (
                F.max("size")
                / try_divide(_count_rows_where(isnotnull("size")), F.sum("keys"))
            ).alias("skew_ratio"),
        )
    )
    return _fill_missing_report_rows(report, "key_column", key_columns).fillna(
        0, ["n_null", "n_keys"]
    )


def _count_rows_where(condition: Column) -> Column:
    return total(when(condition, col("rows")))


def _fill_missing_report_rows(
    report: DataFrame, column: str, names: Sequence[str]
) -> DataFrame:
    """Ensure the report has a row for each name, even when the source table is empty."""
    return table_from_rows(report.sparkSession, zip(names), f"{column} string").join(
        report, column, "left"
    )


def description_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's occurrences in the incident descriptions and the number of incidents that contain it.

    Descriptions are heavily duplicated, so each distinct one is tokenised once and weighted by its incident count.
    """
    description_counts = count_by(
        read_table(spark, data_dir, "incidents"), "description"
    )
    # Append the distinct words to the full word array so that one explode yields both counts.
    tokens = (
        description_counts.select("n", words("description").alias("words"))
        .select(
            "n",
            size("words").alias("length"),
            concat("words", array_distinct("words")).alias("words"),
        )
        .select("n", "length", posexplode_outer("words").alias("position", "word"))
        .filter(isnotnull("word"))
    )
    is_occurrence = col("position") < col("length")
    return tokens.groupBy("word").agg(
        total(when(is_occurrence, col("n"))).alias("n"),
        total(when(~is_occurrence, col("n"))).alias("n_incidents"),
    )
