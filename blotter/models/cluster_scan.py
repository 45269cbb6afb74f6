"""Detect emerging spatial clusters of index offences for early warning.

Implements the prospective space-time permutation scan statistic of Kulldorff et al. (PLoS Medicine, 2005). It needs
no population data: a circle's expected share of recent offences equals its share of all offences. Persistent
hotspots and citywide spikes therefore do not trigger an alert.
"""

import math
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    log,
    negative,
    size,
    sqrt,
    struct,
    unix_date,
)

from blotter.operators.grouping import count_by, total
from blotter.operators.joins import lookup_join
from blotter.operators.ordering import number_rows
from blotter.plans.hotspots import grid_cell
from blotter.plans.populations import get_index_weights, select_plane_points
from blotter.sources.tables import read_table, read_tables
from blotter.workspace import checkpoint

CELL_SIDE_FT = 1000
RADII_FT = (500, 1000, 2000, 3000)
PERIOD_DAYS = (14, 30, 60, 90, 180)

_CIRCLE_COLUMNS = ("cell_x", "cell_y", "radius_ft")
_EPOCH = date(1970, 1, 1)
# Lookback for the rolling offence rate, in preceding days with offences, and its minimum ratio to the median rate.
_RATE_WINDOW_DAYS = 5
_MIN_RATE_RATIO = 0.25


def emerging_cluster_scan(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    significance: float = 0.05,
    radii_ft: Sequence[int] = RADII_FT,
    period_days: Sequence[int] = PERIOD_DAYS,
    include_pending: bool = False,
) -> DataFrame:
    """Find circles with more recent index offences than expected for their location and period, ranked by score.

    Every combination of ``radii_ft`` and ``period_days`` is scanned. All periods end on ``as_of``, which defaults to
    the latest date in the data, excluding outliers. The result contains every significant cluster that does not
    overlap a higher-ranked reported cluster. It also contains the most likely cluster, with ``significant`` set to
    false if it misses the threshold. Centres are in feet on the local plane. If ``include_pending`` is true, reports
    awaiting data entry are also counted.
    """
    incidents_df, codes_df = read_tables(spark, data_dir, "incidents", "offence_codes")
    key_columns = ["id"]
    if include_pending:
        incidents_df = incidents_df.unionByName(
            read_table(spark, data_dir, "pending_reports"), allowMissingColumns=True
        )
        key_columns.append("report_id")
    points_df = select_plane_points(
        incidents_df.filter(isnotnull("occurred_on")),
        *key_columns,
        "iucr",
        "occurred_on",
    )
    offences_df = checkpoint(
        lookup_join(
            points_df, get_index_weights(codes_df), ["iucr"], "left_semi"
        ).distinct()
    )
    as_of = as_of or last_recorded_day(offences_df)
    return scan_clusters(
        offences_df.filter(col("occurred_on") <= as_of),
        as_of,
        significance,
        radii_ft,
        period_days,
    )


def last_recorded_day(offences_df: DataFrame) -> date:
    """Return the latest ``occurred_on`` whose rolling rate is at least ``_MIN_RATE_RATIO`` of the weighted median.

    This excludes dates with mistyped years, which are sparse or have far fewer offences than valid dates.
    """
    # Safe to collect: one row per calendar day, regardless of the number of offences.
    daily_counts = sorted(count_by(offences_df, unix_date("occurred_on")).collect())
    if not daily_counts:
        return _EPOCH
    days, counts = np.array(daily_counts).T
    window_starts = np.maximum(np.arange(len(days)) - _RATE_WINDOW_DAYS, 0)
    weighted_median = partial(np.quantile, q=0.5, weights=counts, method="inverted_cdf")
    # Cap daily counts so that a spike at the end of the data cannot inflate the rate of a much later outlier date.
    cumulative_counts = np.append(
        0, np.cumsum(np.minimum(counts, weighted_median(counts)))
    )
    rolling_rate = (cumulative_counts[1:] - cumulative_counts[window_starts]) / (
        days - days[window_starts] + 1
    )
    return _EPOCH + timedelta(
        int(days[rolling_rate >= _MIN_RATE_RATIO * weighted_median(rolling_rate)][-1])
    )


def scan_clusters(
    offences_df: DataFrame,
    as_of: date,
    significance: float,
    radii_ft: Sequence[int] = RADII_FT,
    period_days: Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Scan ``(x, y, occurred_on)`` offence rows for space-time clusters.

    Offences are aggregated by grid cell once, and all later steps use the cell counts. A circle includes every cell
    whose centre lies within it. ``p_value`` is an upper bound, Bonferroni-corrected for the number of circles and
    periods scanned.
    """
    period_starts = {
        f"last_{days}": as_of - timedelta(days - 1) for days in period_days
    }
    period_counts = [
        count_if(col("occurred_on") >= start).alias(name)
        for name, start in period_starts.items()
    ]
    cells_df = checkpoint(
        offences_df.groupBy(*grid_cell(CELL_SIDE_FT)).agg(
            count("*").alias("ever"), *period_counts
        )
    )
    sum_exprs = [total(name).alias(name) for name in ("ever", *period_starts)]
    city_totals = cells_df.agg(*sum_exprs).first()
    circles_df = checkpoint(
        _expand_by_stencil(cells_df, _build_stencil(radii_ft))
        .groupBy(*_CIRCLE_COLUMNS)
        .agg(*sum_exprs)
    )

    periods = [
        struct(
            lit(start).alias("first_day"),
            col(name).alias("n_observed"),
            (col("ever") * (city_totals[name] / max(city_totals.ever, 1))).alias(
                "n_expected"
            ),
        )
        for name, start in period_starts.items()
    ]
    observed = col("n_observed")
    expected = col("n_expected")
    candidates_df = (
        circles_df.select(*_CIRCLE_COLUMNS, inline(array(*periods)))
        .filter(observed >= expected + 1)
        .withColumn("surprise", _poisson_tail_score(observed, expected))
        .withColumn(
            "p_value",
            least(exp(-col("surprise")) * circles_df.count() * len(periods), lit(1.0)),
        )
        .withColumn("significant", col("p_value") <= significance)
        .withColumn(
            "rank",
            struct(negative("surprise"), "radius_ft", "cell_x", "cell_y", "first_day"),
        )
    )
    top_candidates_df = (
        candidates_df.filter("significant")
        .unionByName(candidates_df.orderBy("rank").limit(1))
        .distinct()
    )
    clusters_df = number_rows(
        _suppress_overlapping_clusters(checkpoint(top_candidates_df), radii_ft),
        ["rank"],
    )
    return clusters_df.select(
        col("row_no").cast("int").alias("cluster_no"),
        *(
            ((col(f"cell_{axis}") + 0.5) * CELL_SIDE_FT).alias(f"centre_{axis}")
            for axis in "xy"
        ),
        "radius_ft",
        "first_day",
        lit(as_of).alias("last_day"),
        "n_observed",
        "n_expected",
        (observed / expected).alias("relative_risk"),
        "p_value",
        "significant",
    )


def _poisson_tail_score(observed: Column, expected: Column) -> Column:
    """Return the negative log of an upper bound on the Poisson tail, which also bounds the permutation tail.

    The first term is the log-likelihood ratio; the rest comes from Stirling's approximation and a geometric series.
    """
    log_likelihood_ratio = observed * log(observed / expected) - (observed - expected)
    return log_likelihood_ratio + log(
        sqrt(observed * math.tau) * (1 - expected / (observed + 1))
    )


def _build_stencil(radii_ft: Sequence[int]) -> Column:
    """Build an array of ``(radius_ft, east, north)`` offsets from a centre cell to every cell within each radius."""
    offsets = range(-(max(radii_ft) // CELL_SIDE_FT), max(radii_ft) // CELL_SIDE_FT + 1)
    struct_exprs = [
        f"named_struct('radius_ft', {radius}, 'east', {east}, 'north', {north})"
        for radius, east, north in product(radii_ft, offsets, offsets)
        if math.hypot(east, north) * CELL_SIDE_FT <= radius
    ]
    return expr(f"array({', '.join(struct_exprs)})")


def _expand_by_stencil(cells_df: DataFrame, stencil: Column) -> DataFrame:
    shifted_coords = {
        "cell_x": col("cell_x") + col("east"),
        "cell_y": col("cell_y") + col("north"),
    }
    return cells_df.select(
        *(name for name in cells_df.columns if name != "radius_ft"), inline(stencil)
    ).withColumns(shifted_coords)


def _suppress_overlapping_clusters(
    candidates_df: DataFrame, radii_ft: Sequence[int]
) -> DataFrame:
    """Apply greedy non-maximum suppression, dropping candidates that overlap a higher-ranked selected cluster.

    Each iteration selects all candidates that rank first in every cell they cover, then drops those that share a
    cell with them. This avoids pairwise comparisons.
    """
    stencil = F.filter(
        _build_stencil(radii_ft), lambda offset: offset["radius_ft"] == col("radius_ft")
    )
    selected_df = candidates_df.limit(0)
    cell_keys = ["cell_x", "cell_y"]
    while not candidates_df.isEmpty():
        covered_cells_df = _expand_by_stencil(
            candidates_df.select(*_CIRCLE_COLUMNS, "rank", size(stencil).alias("size")),
            stencil,
        )
        best_per_cell_df = (
            covered_cells_df.groupBy(*cell_keys)
            .agg(F.min(struct("rank", "size")).alias("best"))
            .select(*cell_keys, "best.*")
        )
        with_counts_df = best_per_cell_df.withColumn(
            "cells_won", count("*").over(Window.partitionBy("rank"))
        )
        selected_cells_df = checkpoint(with_counts_df.filter("cells_won = size"))
        selected_df = selected_df.unionByName(
            candidates_df.join(selected_cells_df, "rank", "left_semi")
        )
        candidates_df = checkpoint(
            candidates_df.join(
                covered_cells_df.join(selected_cells_df, cell_keys, "left_semi"),
                "rank",
                "left_anti",
            )
        )
    return selected_df
