"""Incident trends over time and by street block."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    month,
    trunc,
    try_divide,
    year,
    zeroifnull,
)

from blotter.operators.grouping import count_by
from blotter.operators.ordering import top_rows_per_group
from blotter.plans.populations import get_index_weights
from blotter.sources.records import is_valid, parse_incident_lines
from blotter.sources.tables import read_table, read_tables
from blotter.sources.text_files import ensure_min_parallelism


def weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by weekday (1 is Monday) and hour, using valid raw lines because they retain the time of day."""
    parsed = parse_incident_lines(
        ensure_min_parallelism(
            read_table(spark, data_dir, "incident_lines").select("line_text")
        )
    )
    valid_incidents = parsed.filter(is_valid() & isnotnull("occurred_on"))
    weekday = (F.weekday("occurred_on") + 1).alias("weekday_no")
    return count_by(valid_incidents, weekday, col("occurred_hour").alias("hour_of_day"))


def monthly_index_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count index offences by group and month, with the arrest rate and the count from twelve months earlier.

    Incidents with a null arrest flag are counted but excluded from the rate.
    """
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    code_counts = (
        incidents.filter(isnotnull("occurred_on"))
        .groupBy("iucr", trunc("occurred_on", "month").alias("month_start"))
        .agg(
            count("*").alias("incidents"),
            count("arrest").alias("known"),
            count_if("arrest").alias("arrests"),
        )
    )
    incidents, known_outcomes, arrests = (
        F.sum(col(name) * col("weight")) for name in ("incidents", "known", "arrests")
    )
    monthly_stats = (
        code_counts.join(get_index_weights(codes, "primary_description"), "iucr")
        .groupBy("primary_description", "month_start")
        .agg(
            incidents.alias("n"),
            try_divide(arrests, known_outcomes).alias("arrest_rate"),
        )
    )
    month_index = year("month_start") * 12 + month("month_start")
    prior_year_window = (
        Window.partitionBy("primary_description")
        .orderBy(month_index)
        .rangeBetween(-12, -12)
    )
    return monthly_stats.withColumn(
        "n_year_before", zeroifnull(F.sum("n").over(prior_year_window))
    )


def top_blocks_per_district(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each district's top ``k`` street blocks by incident count, with their share of the district total."""
    incidents = read_table(spark, data_dir, "incidents").filter(
        isnotnull("district") & isnotnull("block")
    )
    block_counts = count_by(incidents, "district", "block")
    district_totals = block_counts.groupBy("district").agg(
        F.sum("n").alias("district_n")
    )
    top_blocks = top_rows_per_group(
        block_counts, ["district"], [desc("n"), "block"], k
    ).join(district_totals, "district")
    return top_blocks.select(
        "district",
        "row_no",
        "block",
        "n",
        (col("n") / col("district_n")).alias("district_share"),
    )


def block_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per year, the minimum number of blocks covering half of all incidents and the Gini index across blocks.

    Only blocks with an incident that year are included. Both metrics use a histogram of per-block counts, which
    has at most about sqrt(2N) rows for N incidents and avoids sorting the blocks themselves.
    """
    incidents = read_table(spark, data_dir, "incidents").filter(
        isnotnull("occurred_on") & isnotnull("block")
    )
    block_counts = count_by(
        incidents, year("occurred_on").alias("calendar_year"), "block"
    )
    histogram = block_counts.groupBy("calendar_year", col("n").alias("size")).agg(
        count("*").alias("blocks")
    )

    year_window = Window.partitionBy("calendar_year")
    size = col("size")
    blocks = col("blocks")
    bin_total = size * blocks
    cumulative = histogram.withColumns(
        {
            "n": F.sum(bin_total).over(year_window),
            "in_busier": F.sum(bin_total).over(year_window.orderBy(desc("size")))
            - bin_total,
        }
    )
    blocks_needed = greatest(ceil((col("n") / 2 - col("in_busier")) / size), lit(0))
    area_under_curve = (
        F.sum(blocks * (col("in_busier") + bin_total / 2)) / F.sum(blocks) / col("n")
    )
    return cumulative.groupBy("calendar_year", "n").agg(
        F.sum(blocks).alias("n_blocks"),
        F.sum(least(blocks, blocks_needed)).alias("blocks_with_half"),
        (area_under_curve * 2 - 1).alias("gini"),
    )
