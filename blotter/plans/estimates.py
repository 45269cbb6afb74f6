"""Fast approximate queries with known error, for exploring a table before running the exact jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from blotter.functions.geo import (
    CITY_CENTRE,
    Point,
    distance_km,
    is_located,
    ring_area_km2,
)
from blotter.operators.sketches import (
    estimate_distinct_count,
    estimate_frequent_values,
    estimate_quantiles,
)
from blotter.plans.density import ring_counts
from blotter.plans.populations import compute_centroid, select_index_offences
from blotter.sources.tables import read_table, read_tables

_SAMPLE_BUCKETS = 1_000_000


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct case and street block counts per district and year, with about 1% relative error."""
    return (
        read_table(spark, data_dir, "incidents")
        .groupBy("district", "occurred_year")
        .agg(
            count("*").alias("n"),
            estimate_distinct_count("case_number").alias("approx_cases"),
            estimate_distinct_count("block").alias("approx_blocks"),
        )
    )


def approx_distance_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0004
) -> DataFrame:
    """Estimate percentiles 1 to 99 of distance from the centroid, with normalised rank error up to ``rank_error``."""
    incidents = read_table(spark, data_dir, "incidents")
    distances = incidents.filter(is_located()).select(
        distance_km(compute_centroid(incidents))
    )
    return (
        estimate_quantiles(
            distances, [percentile / 100 for percentile in range(1, 100)], rank_error
        )
        .select("n", posexplode("estimates").alias("position", "distance_km"))
        .select((col("position") + 1).alias("percent_no"), "n", "distance_km")
    )


def approx_hot_keys(
    spark: SparkSession,
    data_dir: str,
    key_columns: Sequence[str] = ("iucr", "block"),
    min_share: float = 0.003,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find hot keys with approximately ``min_share`` or more of the rows, in one scan and without a shuffle by key."""
    return (
        estimate_frequent_values(
            read_table(spark, data_dir, "incidents").select(*key_columns),
            min_share,
            max_error,
        )
        .unpivot([], None, "key_column", "values")
        .select("key_column", inline("values").alias("key_value", "approx_rows"))
        .filter(isnotnull("key_value"))
    )


def sampled_radial_density(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    centre: Point = CITY_CENTRE,
    seed: int = 0,
) -> DataFrame:
    """Estimate the ring density of index offences around a known centre from a sample of the incidents.

    Rows are sampled by a hash of their id, file name and row index, so the sample is deterministic across runs
    and clusters, and duplicate rows are still sampled independently.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}.")
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    bucket = pmod(
        xxhash64(lit(seed), "id", "_metadata.file_name", "_metadata.row_index"),
        lit(_SAMPLE_BUCKETS),
    )
    rings = ring_counts(
        select_index_offences(
            incidents.filter(bucket < round(fraction * _SAMPLE_BUCKETS)), codes
        ),
        centre,
    )
    density = col("n") / fraction / ring_area_km2("ring_km")
    return rings.select(
        "ring_km", col("n").alias("n_sampled"), density.alias("density_per_km2")
    )
