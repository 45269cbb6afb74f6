"""Enrich incidents from the code table and the street register. Both joins have skewed keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from blotter.functions.geo import is_located
from blotter.operators.grouping import count_by
from blotter.operators.joins import (
    DEFAULT_SALTS,
    complete_grid,
    lookup_join,
    salted_join,
)
from blotter.sources.tables import read_tables, write_table
from blotter.workspace import checkpoint, new_folder


def enrich_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the official descriptions and index flag to every incident; they are null for unmatched codes."""
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    facts = incidents.select("id", "occurred_on", "iucr")
    enriched = lookup_join(
        facts, codes.withColumnRenamed("code", "iucr"), ["iucr"], "left"
    )
    return enriched.select(
        *facts.columns, "primary_description", "secondary_description", "is_index"
    )


def extract_index_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the located index offences as a table of their own: exactly the rows that ``radial_density`` counts."""
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    index_codes = codes.filter("is_index").select(col("code").alias("iucr"))
    extract = lookup_join(incidents.filter(is_located()), index_codes, ["iucr"]).select(
        *incidents.columns
    )
    return write_table(extract, output_dir or new_folder(spark, "index-incidents"))


def salted_code_join(
    spark: SparkSession, data_dir: str, how: str = "inner", salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Shuffle-join incidents to codes, salting each code across ``salts`` buckets; ``salt`` is each row's bucket.

    Use this when the code table is too large to broadcast. ``how`` may also be ``left``, or ``left_anti`` for
    the unmatched incidents only.
    """
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    code_lookup = codes.select(
        col("code").alias("iucr"), "secondary_description", "is_index"
    )
    joined = salted_join(
        incidents.select("id", "iucr"),
        code_lookup,
        ["iucr"],
        how,
        spread_by="id",
        salts=salts,
    )
    return joined.select("id", *(name for name in joined.columns if name != "id"))


def skewed_block_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add land use and block midpoint from the street register to every incident.

    The register grows with the city, so it is broadcast only while it is within the size threshold. Above that,
    incidents with hot or null block keys are distributed across all tasks to mitigate skew.
    """
    incidents, blocks = read_tables(spark, data_dir, "incidents", "street_blocks")
    block_lookup = blocks.selectExpr(
        "block",
        "true AS registered",
        "land_use",
        "latitude AS block_latitude",
        "longitude AS block_longitude",
    )
    joined = lookup_join(
        incidents.select("id", "block"), block_lookup, ["block"], "left"
    )
    return joined.select("id", *block_lookup.columns).fillna(False, ["registered"])


def code_district_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per district for every code in the code table, filling missing combinations with zero."""
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    counts = checkpoint(
        count_by(
            incidents.filter(isnotnull("district")),
            col("iucr").alias("code"),
            "district",
        )
    )
    return complete_grid(
        counts, codes.select("code").distinct(), counts.select("district").distinct()
    )
