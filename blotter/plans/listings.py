"""Jobs that deduplicate and sort the incidents and collect them into lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, size

from blotter.operators.grouping import count_by, collect_ordered_lists
from blotter.operators.ordering import number_rows, top_rows
from blotter.session import get_shuffle_partitions
from blotter.sources.tables import read_table


def distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical rows left by overlapping exports; ``n_copies`` counts each row's occurrences."""
    incidents = read_table(spark, data_dir, "incidents")
    return count_by(incidents, *incidents.columns).withColumnRenamed("n", "n_copies")


def sort_incidents_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and number all incidents by code, date and id, nulls first. Skewed codes are split across tasks."""
    sort_cols = ["iucr", "occurred_on", "id"]
    incidents = read_table(spark, data_dir, "incidents").select(*sort_cols)
    return number_rows(incidents, sort_cols, get_shuffle_partitions(spark)).select(
        "row_no", *sort_cols
    )


def earliest_incidents(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the first ``k`` dated incidents, ordered by date and id, as a preview with all columns."""
    dated_incidents = read_table(spark, data_dir, "incidents").filter(
        isnotnull("occurred_on")
    )
    return top_rows(dated_incidents, ["occurred_on", "id"], k)


def block_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the offence codes for each block and year into a list ordered by date and id."""
    group_keys = ["block", "occurred_year"]
    code_lists = collect_ordered_lists(
        read_table(spark, data_dir, "incidents"),
        group_keys,
        "iucr",
        ("occurred_on", "id"),
        "codes",
    )
    return code_lists.select(
        *group_keys, size("codes").cast("long").alias("n"), "codes"
    )
