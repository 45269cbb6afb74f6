"""Streaming aggregations over incident reports. Late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    lit,
    when,
)

from blotter.functions.geo import CITY_CENTRE, ROW_POINT, Point, is_located
from blotter.operators.grouping import count_by
from blotter.plans.density import compute_index_density
from blotter.sources.keyed_table import DELETED_COLUMN, KeyedTable
from blotter.sources.tables import read_table, read_tables
from blotter.streaming.inputs import replaying
from blotter.streaming.outputs import apply_batches, upsert_aggregates
from blotter.streaming.repeats import deduplicate_stream
from blotter.workspace import checkpoint, new_folder

BURST_GAP_DAYS = 7
MIN_BURST_SIZE = 3


def get_density_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, "ring_km int, n bigint, density_per_km2 double", ["ring_km"]
    )


def stream_radial_density(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    centre: Point = CITY_CENTRE,
) -> DataFrame:
    """Maintain the density of index offences per ring around a fixed centre as incidents arrive."""
    folder = output_dir or new_folder(spark, "live-density")
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    table = get_density_table(spark, folder)
    with replaying(incidents.select("iucr", *ROW_POINT), output_dir) as replay:
        density = compute_index_density(replay.stream(), codes, centre)
        replay.run(lambda: upsert_aggregates(density, table))
    return table.read()


def compute_district_centroids(incidents: DataFrame) -> DataFrame:
    """Compute each district's incident count, geolocated count and centroid. ``incidents`` may be a stream."""
    has_location = is_located()
    return incidents.groupBy("district").agg(
        count("*").alias("n"),
        count_if(has_location).alias("n_located"),
        *(avg(when(has_location, col(axis))).alias(axis) for axis in ROW_POINT),
    )


def get_centroid_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = (
        "district string, n bigint, n_located bigint, latitude double, longitude double"
    )
    return KeyedTable(spark, path, schema, ["district"])


def stream_district_centroids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running incident count and centroid for each district."""
    folder = output_dir or new_folder(spark, "live-centroids")
    incidents = read_table(spark, data_dir, "incidents")
    table = get_centroid_table(spark, folder)
    with replaying(incidents.select("district", *ROW_POINT), output_dir) as replay:
        centroids = compute_district_centroids(replay.stream())
        replay.run(lambda: upsert_aggregates(centroids, table))
    return table.read()


def get_block_session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of sessions per block. Single-incident sessions are kept, as they may grow into bursts."""
    return KeyedTable(
        spark,
        path,
        "block string, first_day date, last_day date, n bigint",
        ["block", "first_day"],
    )


def get_first_block_reports(incidents: DataFrame) -> DataFrame:
    """Return the first report with a non-null block and date for each incident."""
    return deduplicate_stream(
        incidents.select("id", "block", "occurred_on").dropna(), "id"
    )


def extend_runs(table: KeyedTable, reports: DataFrame, label: str) -> None:
    """Merge a batch from ``get_first_block_reports`` into the stored sessions, replacing those it extends or bridges.

    Reports are pre-aggregated by day, so the work per block is bounded by the number of dates even for hot keys.
    Daily counts and stored sessions stay co-partitioned with the table by block until the changes are written.
    """
    # Materialise even a retried batch, because the upstream deduplication only commits its state when it is read.
    daily_counts = checkpoint(
        count_by(reports, "block", col("occurred_on").alias("first_day"))
    )
    if label == table.last_label():
        return
    num_partitions = table.partitions_for(daily_counts.count())
    daily_counts = daily_counts.repartition(num_partitions, "block")
    intervals = daily_counts.withColumns(
        {"last_day": col("first_day"), "is_new": lit(True)}
    )
    if table.log.count():
        stored_sessions = table.read_matching(
            checkpoint(daily_counts.select("block").distinct()), num_partitions
        )
        intervals = stored_sessions.withColumn("is_new", lit(False)).unionByName(
            intervals
        )
    block_window = Window.partitionBy("block").orderBy("first_day", "is_new")
    max_previous_end = F.max("last_day").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = isnull(max_previous_end) | (
        datediff("first_day", max_previous_end) > BURST_GAP_DAYS
    )
    session_start = F.max("opening_day").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_superseded = ~col("is_new") & (col("first_day") != col("run_start"))
    changed_sessions = (
        intervals.withColumn("opening_day", when(is_session_start, col("first_day")))
        .withColumn("run_start", session_start)
        .groupBy("block", "run_start")
        .agg(
            F.max("last_day").alias("last_day"),
            F.sum("n").alias("n"),
            F.max("is_new").alias("changed"),
            collect_list(when(is_superseded, col("first_day"))).alias("absorbed"),
        )
        .filter("changed")
    )
    changes = changed_sessions.withColumn(
        "first_day", explode(array_append("absorbed", col("run_start")))
    )
    table.upsert(
        changes.withColumn(DELETED_COLUMN, col("first_day") != col("run_start")),
        label,
        num_partitions,
    )


def stream_block_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts: three or more incidents on a block, each at most a week after the previous one.

    A late report may extend a burst or merge two bursts.
    """
    folder = output_dir or new_folder(spark, "live-bursts")
    incidents = read_table(spark, data_dir, "incidents")
    table = get_block_session_table(spark, folder)
    with replaying(
        incidents.select("id", "block", "occurred_on"), output_dir
    ) as replay:
        reports = get_first_block_reports(replay.stream())
        replay.run(lambda: apply_batches(reports, table, extend_runs, large_state=True))
    return table.read().filter(col("n") >= MIN_BURST_SIZE)
