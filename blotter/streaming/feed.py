"""Streaming views of the change feed. Deliveries are deduplicated, and late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from blotter.operators.joins import lookup_join
from blotter.plans.feed import incident_table, merge_deliveries
from blotter.plans.populations import get_code_flags, filter_unmatched
from blotter.sources.keyed_table import KeyedTable
from blotter.sources.tables import read_table, read_tables
from blotter.streaming.inputs import replaying
from blotter.streaming.outputs import apply_batches, upsert_aggregates
from blotter.streaming.repeats import deduplicate_stream
from blotter.workspace import new_folder

WINDOW_DAYS = 7


def aggregate_missing_codes(feed: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the delivery count and first and last receipt times for each code missing from the code table."""
    # Filter before deduplicating to keep the ids of matched deliveries out of the state store.
    unmatched_deliveries = filter_unmatched(
        feed.select("delivery_id", "received_at", "iucr"), codes
    )
    return (
        deduplicate_stream(unmatched_deliveries, "delivery_id")
        .groupBy("iucr")
        .agg(
            count("*").alias("n"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def get_missing_code_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "iucr string, n bigint, first_received_at timestamp_ntz, last_received_at timestamp_ntz"
    return KeyedTable(spark, path, schema, ["iucr"])


def stream_missing_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the change feed for offence codes missing from the code table, including null codes."""
    folder = output_dir or new_folder(spark, "live-missing-codes")
    feed, codes = read_tables(spark, data_dir, "incident_updates", "offence_codes")
    table = get_missing_code_table(spark, folder)
    with replaying(
        feed.select("delivery_id", "received_at", "iucr"), output_dir
    ) as replay:
        missing_codes = aggregate_missing_codes(replay.stream(), codes)
        replay.run(lambda: upsert_aggregates(missing_codes, table, large_state=True))
    return table.read()


def compute_sliding_district_counts(
    feed: DataFrame, codes: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Count total and index-offence deliveries per district over sliding windows that start each midnight."""
    deliveries = deduplicate_stream(
        feed.select("delivery_id", "received_at", "district", "iucr"), "delivery_id"
    )
    return (
        lookup_join(deliveries, get_code_flags(codes), ["iucr"], "left")
        .groupBy(window("received_at", f"{window_days} days", "1 day"), "district")
        .agg(count("*").alias("n"), count_if("is_index").alias("n_index"))
        .select(
            col("window.start").cast("date").alias("window_start"),
            "district",
            "n",
            "n_index",
        )
    )


def get_window_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "window_start date, district string, n bigint, n_index bigint"
    return KeyedTable(spark, path, schema, ["window_start", "district"])


def stream_sliding_district_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count deliveries per district in 7-day windows with a 1-day slide. Late deliveries update their own windows."""
    folder = output_dir or new_folder(spark, "live-district-counts")
    feed, codes = read_tables(spark, data_dir, "incident_updates", "offence_codes")
    table = get_window_counts_table(spark, folder)
    with replaying(
        feed.select("delivery_id", "received_at", "district", "iucr"), output_dir
    ) as replay:
        counts = compute_sliding_district_counts(replay.stream(), codes)
        replay.run(lambda: upsert_aggregates(counts, table, large_state=True))
    return table.read()


def stream_upsert_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a table of each incident's latest version, regardless of arrival order.

    The target table serves as the state: each batch is compared with it, and only newer versions are written.
    """
    folder = output_dir or new_folder(spark, "live-incidents")
    table = incident_table(spark, folder)
    with replaying(
        read_table(spark, data_dir, "incident_updates"), output_dir
    ) as replay:
        deliveries = replay.stream()
        replay.run(lambda: apply_batches(deliveries, table, merge_deliveries))
    return table.read()
