"""Incrementally update stored ring counts from the change feed, without a full recompute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, isnotnull, lit, trunc, when

from blotter.functions.geo import (
    CITY_CENTRE,
    ROW_POINT,
    Point,
    distance_km,
    is_located,
    ring_density,
    ring_index,
)
from blotter.operators.grouping import total
from blotter.operators.joins import lookup_join
from blotter.operators.versions import (
    VERSION_ORDER,
    filter_newer_versions,
    get_latest_versions,
)
from blotter.plans.feed import as_versions
from blotter.plans.populations import get_index_weights
from blotter.sources.keyed_table import SNAPSHOT, UPSERTS_PER_BUCKET, KeyedTable
from blotter.sources.tables import read_tables
from blotter.workspace import checkpoint, new_folder

_CONTRIBUTIONS_SCHEMA = (
    "id string, updated_on date, delivery_id bigint, ring_km int, weight bigint, "
    "replaced_ring_km int, replaced_weight bigint"
)
_RING_COUNTS_SCHEMA = "ring_km int, n_before bigint, n_after bigint"


class RingCountStore:
    """Stores ring counts of index offences and the contribution of each incident's latest version.

    Each change is first committed to the contributions table, along with the replaced version's contribution.
    Those commits are then applied to the ring counts one at a time, so the next call recovers from an
    interruption between the two steps. Use the same ``codes`` and ``centre`` for the lifetime of a store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        codes: DataFrame,
        centre: Point = CITY_CENTRE,
    ):
        self.contributions = KeyedTable(
            spark, f"{path}/contributions", _CONTRIBUTIONS_SCHEMA, ["id"]
        )
        self.rings = KeyedTable(
            spark, f"{path}/rings", _RING_COUNTS_SCHEMA, ["ring_km"]
        )
        self._weights = checkpoint(get_index_weights(codes))
        self._ring = when(
            is_located() & isnotnull("weight"), ring_index(distance_km(centre))
        )

    def create(self, incidents: DataFrame) -> None:
        """Initialise the store from the incidents, counting each id once, unless it is already initialised."""
        if not self.contributions.log.count():
            null_columns = {
                "replaced_ring_km": lit(None).cast("int"),
                "replaced_weight": lit(None).cast("long"),
            }
            initial_contributions = self._contributions_of(
                as_versions(incidents)
            ).distinct()
            self.contributions.replace(
                initial_contributions.withColumns(null_columns), incidents.count()
            )
        self.update_rings()

    def apply(self, updates: DataFrame, label: str) -> None:
        """Apply the updates that are newer than the stored versions. This operation is idempotent."""
        self.record(updates, label)
        self.update_rings()
        for table in (self.contributions, self.rings):
            table.compact(UPSERTS_PER_BUCKET)

    def record(self, updates: DataFrame, label: str) -> None:
        """Upsert the new contributions. Ring counts are updated separately by ``update_rings``."""
        incoming = checkpoint(get_latest_versions(self._contributions_of(updates)))
        existing = self.contributions.read_matching(incoming.select("id")).select(
            *incoming.columns
        )
        newer_versions = filter_newer_versions(incoming, existing)
        replaced_columns = {
            f"replaced_{name}": col(f"replaced.{name}")
            for name in ("ring_km", "weight")
        }
        self.contributions.upsert(newer_versions.withColumns(replaced_columns), label)

    def update_rings(self) -> None:
        """Apply unprocessed commits from the contributions table to the ring counts."""
        last_applied = self.rings.last_label()
        for commit in self.contributions.log.commits(
            int(last_applied.partition("-")[2]) + 1 if last_applied else 0
        ):
            label = f"contributions-{commit.number}"
            is_first = commit.number == 0
            # Snapshots after the first commit contain only contributions that were already counted.
            if commit.label == SNAPSHOT and not is_first:
                continue
            deltas = self.contributions.rows_of(commit).selectExpr(
                "stack(2, ring_km, weight, replaced_ring_km, -replaced_weight) AS (ring_km, n_after)"
            )
            deltas = deltas.filter(isnotnull("ring_km")).withColumn(
                "n_before", col("n_after") * int(is_first)
            )
            counts = self.rings.read().unionByName(deltas).groupBy("ring_km")
            self.rings.upsert(
                counts.agg(
                    *(total(name).alias(name) for name in ("n_before", "n_after"))
                ),
                label,
            )

    def density(self) -> DataFrame:
        """Return the initial count, current count and current density of each ring where either count is positive."""
        rings = self.rings.read().filter((col("n_before") > 0) | (col("n_after") > 0))
        return rings.select("*", ring_density("n_after"))

    def _contributions_of(self, versions: DataFrame) -> DataFrame:
        projected = versions.select("id", *VERSION_ORDER, "iucr", *ROW_POINT)
        weighted = lookup_join(projected, self._weights, ["iucr"], "left")
        return weighted.select(
            "id", *VERSION_ORDER, self._ring.alias("ring_km"), "weight"
        )


def incremental_density_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    centre: Point = CITY_CENTRE,
) -> DataFrame:
    """Refresh the stored ring density from the change feed in monthly batches, retracting superseded versions.

    The result equals a full recompute over the latest version of each incident.
    """
    incidents, feed, codes = read_tables(
        spark, data_dir, "incidents", "incident_updates", "offence_codes"
    )
    store = RingCountStore(
        spark, output_dir or new_folder(spark, "ring-counts"), codes, centre
    )
    store.create(incidents)
    month_start = trunc(col("received_at").cast("date"), "month")
    for (month,) in sorted(feed.select(month_start).distinct().collect()):
        start, end = (
            add_months(lit(month), offset).cast("timestamp_ntz") for offset in (0, 1)
        )
        store.apply(
            feed.filter((col("received_at") >= start) & (col("received_at") < end)),
            f"{month:%Y-%m}",
        )
    return store.density()
