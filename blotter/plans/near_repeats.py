"""Near-repeat analysis: offences with the same code that are close in space and time, often due to one offender."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    log1p,
    min_by,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from blotter.functions.geo import ROW_POINT, is_located
from blotter.operators.components import connected_components
from blotter.operators.grouping import total
from blotter.operators.joins import lookup_join
from blotter.operators.neighbours import NeighbourSearch
from blotter.sources.tables import read_table
from blotter.workspace import ScratchSpace, checkpoint

NEAR_REPEAT_RADIUS_KM = 0.2
NEAR_REPEAT_WINDOW_DAYS = 7


def build_offence_events(incidents: DataFrame) -> DataFrame:
    """Return deduplicated incidents that have a location, date and code, in the ``NeighbourSearch`` input schema."""
    valid = incidents.filter(
        is_located() & isnotnull("iucr") & isnotnull("occurred_on")
    )
    deduplicated = valid.selectExpr(
        "id", "iucr AS kind", "unix_date(occurred_on) AS day", *ROW_POINT
    ).distinct()
    return deduplicated.withColumn("weight", lit(1))


def near_repeat_counts(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = NEAR_REPEAT_RADIUS_KM,
    days: int = NEAR_REPEAT_WINDOW_DAYS,
) -> DataFrame:
    """For each incident, count nearby same-code offences in the lookback window and the days since the latest one.

    Same-day offences are excluded because the order within a day is unknown.
    """
    with ScratchSpace(spark) as scratch:
        search = NeighbourSearch(
            build_offence_events(read_table(spark, data_dir, "incidents")),
            radius_km,
            scratch,
        )
        prior_counts = search.tally(search.events, 1, days).select(
            "id", "n", "days_before"
        )
        all_events = prior_counts.unionByName(
            search.events.select("id"), allowMissingColumns=True
        )
        aggregates = total("n").alias("n_forerunners"), F.min("days_before").alias(
            "days_since_last"
        )
        return checkpoint(all_events.groupBy("id").agg(*aggregates))


def near_repeat_series(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = NEAR_REPEAT_RADIUS_KM,
    days: int = NEAR_REPEAT_WINDOW_DAYS,
) -> DataFrame:
    """Group same-code offences that are close in space and time into series, using connected components.

    A series has at least two incidents and takes the id of its earliest. All incidents in a patch are connected by
    construction, so the graph uses patches as vertices, which limits the vertex degree to a few hundred.
    """
    with ScratchSpace(spark) as scratch:
        search = NeighbourSearch(
            build_offence_events(read_table(spark, data_dir, "incidents")),
            radius_km,
            scratch,
        )
        events = search.events_by_patch()
        edges = search.tally(events, 0, days, by_patch=True).selectExpr(
            "patch AS source", "other_patch AS target"
        )
        components = connected_components(
            edges.filter("source != target")
        ).withColumnRenamed("vertex", "patch")
        labelled = lookup_join(
            events.select("id", "day", "patch"), components, ["patch"], "left"
        )
        members = checkpoint(
            labelled.select("id", "day", coalesce("component", "patch").alias("series"))
        )
    series = members.groupBy("series").agg(
        min_by("id", struct("day", "id")).alias("series_id"),
        count("*").alias("series_size"),
    )
    multi_incident_series = checkpoint(series.filter(col("series_size") > 1))
    return lookup_join(members, multi_incident_series, ["series"]).select(
        "id", "series_id", "series_size"
    )


def near_repeat_significance(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = NEAR_REPEAT_RADIUS_KM,
    days: int = NEAR_REPEAT_WINDOW_DAYS,
) -> DataFrame:
    """Test, per offence code, whether near repeats exceed what spatial and temporal clustering alone explain.

    This is the Knox test. Under a random permutation of dates across locations, the number of pairs close in both
    space and time has mean ``expected_in_both`` and variance ``variance_in_both``. The variance far exceeds the
    mean when there are both spatial hotspots and temporal peaks, because their pairs share incidents.
    ``knox_ratio`` is the observed count divided by the mean. ``z_score`` is the normal deviate with approximately
    the same tail probability as the observed count, so a single pair is not significant however small the mean.
    Pairs are counted without being materialised.
    """
    with ScratchSpace(spark) as scratch:
        events = scratch.table(
            build_offence_events(read_table(spark, data_dir, "incidents")).drop("id")
        )
        temporal = _aggregate_pair_statistics(
            _count_temporal_neighbours(events, days), "time"
        )
        spatial = _aggregate_pair_statistics(
            _count_spatial_neighbours(events, radius_km, scratch), "space"
        ).drop("n")
        pair_stats = checkpoint(
            temporal.join(spatial, "kind").join(
                _count_space_time_pairs(events, radius_km, days, scratch), "kind"
            )
        )
    n = col("n").cast("double")
    observed = col("close_in_both")
    expected = col("expected_in_both")
    variance = col("variance_in_both")
    moments = pair_stats.select(
        col("kind").alias("iucr"),
        "n",
        "close_in_time",
        "close_in_space",
        "close_in_both",
        try_divide(col("close_in_space") * col("close_in_time"), n * (n - 1) / 2).alias(
            "expected_in_both"
        ),
        _permutation_variance(n).alias("variance_in_both"),
    )
    z_score = when(expected > 0, _signed_root_deviance(observed, expected, variance))
    return moments.withColumns(
        {"knox_ratio": try_divide(observed, expected), "z_score": z_score}
    )


def _permutation_variance(n: Column) -> Column:
    """Compute Mantel's variance as an incident term plus a residual pair term, avoiding catastrophic cancellation."""

    def residual(dimension: str) -> Column:
        close_pairs = col(f"close_in_{dimension}")
        return close_pairs * (1 - close_pairs / (n * (n - 1) / 2)) - col(
            f"unevenness_in_{dimension}"
        ) / (n - 2)

    incident_term = (
        col("unevenness_in_space")
        * col("unevenness_in_time")
        / ((n - 2) * (n - 2) * (n - 1))
    )
    pair_term = residual("space") * residual("time") / (n * (n - 3) / 2)
    return when(n > 2, incident_term).otherwise(0.0) + when(n > 3, pair_term).otherwise(
        0.0
    )


def _signed_root_deviance(observed: Column, mean: Column, variance: Column) -> Column:
    """Compute the signed root deviance of a negative binomial count, with a continuity correction of 0.5."""
    excess = signum(observed - mean) * greatest(F.abs(observed - mean) - 0.5, lit(0.0))
    # Without overdispersion, treat the count as Poisson: the limit as the size parameter tends to infinity.
    size = mean / greatest(variance / mean - 1, lit(1e-9))
    deviance = (mean + excess) * log1p(excess / mean) - (mean + excess + size) * log1p(
        excess / (mean + size)
    )
    return signum(excess) * sqrt(2 * greatest(deviance, lit(0.0)))


def _aggregate_pair_statistics(
    neighbour_counts: DataFrame, dimension: str
) -> DataFrame:
    """For each ``kind``, compute the number of close pairs and the sum of squared deviations of ``neighbours``.

    Pair counts are doubles because they can overflow a 64-bit integer.
    """
    weight = col("weight")
    neighbours = col("neighbours").cast("double")
    n = F.sum(weight)
    degree_sum = F.sum(weight * neighbours)
    sum_of_squares = (
        F.sum(weight * neighbours * neighbours) - degree_sum * degree_sum / n
    )
    return neighbour_counts.groupBy("kind").agg(
        n.alias("n"),
        (degree_sum / 2).alias(f"close_in_{dimension}"),
        sum_of_squares.alias(f"unevenness_in_{dimension}"),
    )


def _count_temporal_neighbours(events: DataFrame, days: int) -> DataFrame:
    daily = events.groupBy("kind", "day").agg(F.sum("weight").alias("weight"))
    day_window = Window.partitionBy("kind").orderBy("day").rangeBetween(-days, days)
    return daily.withColumn("neighbours", F.sum("weight").over(day_window) - 1)


def _count_spatial_neighbours(
    events: DataFrame, radius_km: float, scratch: ScratchSpace
) -> DataFrame:
    search = _build_spatial_search(events.withColumn("day", lit(0)), radius_km, scratch)
    neighbour_counts = search.tally(search.events, 0, 0)
    return neighbour_counts.groupBy(*search.events.columns).agg(
        (F.sum("n") - 1).alias("neighbours")
    )


def _count_space_time_pairs(
    events: DataFrame, radius_km: float, days: int, scratch: ScratchSpace
) -> DataFrame:
    search = _build_spatial_search(events, radius_km, scratch)
    pair_counts = search.tally(search.events, 0, days).selectExpr(
        "kind", "weight * if(days_before = 0, 0.5D, 1D) * n AS pairs"
    )
    # Same-day pairs are halved because they match in both directions. Each event also matches itself, so subtract that.
    self_match_correction = search.events.selectExpr("kind", "-0.5D * weight AS pairs")
    return (
        pair_counts.unionByName(self_match_correction)
        .groupBy("kind")
        .agg(F.sum("pairs").alias("close_in_both"))
    )


def _build_spatial_search(
    events: DataFrame, radius_km: float, scratch: ScratchSpace
) -> NeighbourSearch:
    weighted_points = events.groupBy("kind", "day", *ROW_POINT).agg(
        F.sum("weight").alias("weight")
    )
    return NeighbourSearch(weighted_points, radius_km, scratch)
