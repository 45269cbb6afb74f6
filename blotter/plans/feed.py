"""Jobs that compare the change feed with the stored incidents and merge it into them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from blotter.operators.grouping import cogroup, count_by, total
from blotter.operators.joins import lookup_join
from blotter.operators.sets import intersect_rows, subtract_rows, deduplicate_hot_keys
from blotter.operators.versions import (
    VERSION_ORDER,
    filter_newer_versions,
    get_latest_versions,
)
from blotter.plans.populations import get_code_flags
from blotter.schemas import INCIDENT_VERSIONS, INCIDENTS
from blotter.sources.keyed_table import KeyedTable
from blotter.sources.tables import read_tables, write_table
from blotter.workspace import checkpoint, new_folder

TRACKED_COLUMNS = ("iucr", "block", "arrest")


def _read_stored_and_feed_records(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    """Read the stored incidents and the change feed, selecting only the incident columns."""
    return [
        df.select(*INCIDENTS.names)
        for df in read_tables(spark, data_dir, "incidents", "incident_updates")
    ]


def union_incident_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both sources, keeping duplicates, and tag each record's ``origin`` as ``stored`` or ``feed``."""
    stored, feed = _read_stored_and_feed_records(spark, data_dir)
    return stored.selectExpr("'stored' AS origin", "*").unionByName(
        feed.selectExpr("'feed' AS origin", "*")
    )


def intersect_incident_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct feed records that exactly match a stored record."""
    stored, feed = _read_stored_and_feed_records(spark, data_dir)
    return intersect_rows(feed, stored)


def subtract_known_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and changed feed records (those with no exact stored match), keeping duplicates."""
    stored, feed = _read_stored_and_feed_records(spark, data_dir)
    return subtract_rows(feed, stored)


def cogroup_case_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup the stored and feed offence codes by case number, with one sorted array per source."""
    stored, feed = _read_stored_and_feed_records(spark, data_dir)
    return cogroup(
        {"stored_codes": stored, "feed_codes": feed}, ["case_number"], "iucr"
    )


def as_versions(incidents: DataFrame) -> DataFrame:
    """Add a null ``delivery_id`` so that stored incidents match the versioned schema."""
    return incidents.withColumn("delivery_id", lit(None).cast("long"))


def incident_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that holds each incident's latest version and its ``delivery_id``."""
    return KeyedTable(spark, path, INCIDENT_VERSIONS, ["id"])


def merge_deliveries(table: KeyedTable, deliveries: DataFrame, label: str) -> None:
    """Upsert the deliveries that are new or newer than the table's version. The merge is idempotent.

    Reads only three columns from the table parts that contain the incoming ids, and writes only inserts and updates.
    """
    incoming = checkpoint(
        get_latest_versions(deliveries.select(*INCIDENT_VERSIONS.names))
    )
    existing = table.read_matching(incoming.select("id")).select("id", *VERSION_ORDER)
    table.upsert(filter_newer_versions(incoming, existing), label)


def upsert_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the keyed incident table, keeping the latest version of each incident.

    The table is created on the first run. An interrupted merge leaves it readable and is safe to rerun.
    """
    incidents, feed = read_tables(spark, data_dir, "incidents", "incident_updates")
    table = incident_table(spark, output_dir or new_folder(spark, "incident-table"))
    if not table.log.count():
        n_rows = incidents.count()
        n_partitions = table.partitions_for(n_rows)
        # Match the table's partitioning so that it can drop the remaining duplicates without another shuffle.
        partitioned = deduplicate_hot_keys(incidents, "id", n_partitions).repartition(
            n_partitions, "id"
        )
        table.replace(as_versions(partitioned), n_rows)
    merge_deliveries(table, feed, "feed")
    return table.read()


def incident_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each incident's offence code, block and arrest flag.

    Only the latest version per day is used, and undated versions are ignored. ``valid_to`` is exclusive,
    and null for the current state.
    """
    incidents, feed = read_tables(spark, data_dir, "incidents", "incident_updates")
    columns = ["id", *TRACKED_COLUMNS, *VERSION_ORDER]
    versions = (
        as_versions(incidents).select(*columns).unionByName(feed.select(*columns))
    )
    # Deduplicating to one row per id and day bounds the window partition size below, even for hot ids.
    daily_versions = get_latest_versions(
        versions.filter(isnotnull("updated_on")), ["id", "updated_on"]
    )
    history_window = Window.partitionBy("id").orderBy("updated_on")
    state = struct(*TRACKED_COLUMNS)
    history = (
        daily_versions.withColumn(
            "unchanged", state.eqNullSafe(lag(state).over(history_window))
        )
        .filter(~col("unchanged"))
        .select(
            "id",
            row_number().over(history_window).alias("version_no"),
            *TRACKED_COLUMNS,
            col("updated_on").alias("valid_from"),
            lead("updated_on").over(history_window).alias("valid_to"),
        )
    )
    return write_table(history, output_dir or new_folder(spark, "incident-history"))


def reclassification_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per district, the stored incidents that the feed revises, recodes, downgrades or upgrades.

    A downgrade changes an index offence to a non-index one. It lowers published figures without reducing crime, so
    outlier districts warrant an audit. The district comes from the stored record; unknown codes count as non-index.
    """
    incidents, feed, codes = read_tables(
        spark, data_dir, "incidents", "incident_updates", "offence_codes"
    )
    latest = checkpoint(get_latest_versions(feed.select("id", "iucr", *VERSION_ORDER)))
    stored = as_versions(incidents).select("id", "district", "iucr", *VERSION_ORDER)
    stored = lookup_join(stored, latest.select("id"), ["id"], "left_semi").distinct()
    revised = filter_newer_versions(latest, stored).filter(isnotnull("replaced"))
    transitions = count_by(
        revised,
        "replaced.district",
        col("replaced.iucr").alias("old"),
        col("iucr").alias("new"),
    )
    for code_col, flag_col in (("old", "was_index"), ("new", "is_index")):
        transitions = transitions.join(
            get_code_flags(codes).toDF(code_col, flag_col), code_col, "left"
        ).fillna(False, [flag_col])
    conditions = {
        "n_revised": lit(True),
        "n_recoded": ~equal_null("old", "new"),
        "n_downgraded": col("was_index") & ~col("is_index"),
        "n_upgraded": col("is_index") & ~col("was_index"),
    }
    return transitions.groupBy("district").agg(
        *(total(when(cond, col("n"))).alias(name) for name, cond in conditions.items())
    )
