"""Gaussian mixture model of incident locations, fitted by expectation-maximisation (EM)."""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, covar_pop, expr, var_pop

from blotter.operators.grouping import count_by, total
from blotter.operators.ordering import number_rows
from blotter.plans.populations import select_plane_points
from blotter.sources.tables import read_table, table_from_rows
from blotter.workspace import checkpoint

logger = logging.getLogger(__name__)

# Variance floor (a standard deviation of 100 feet) that stops a component collapsing onto one busy address.
# Spark's own GaussianMixture is not used because it has no such floor.
MIN_VARIANCE = 10_000.0
MAX_PASSES = 100
# Convergence tolerance: the minimum gain in mean log-likelihood needed to run another pass over all points.
MIN_GAIN = 5e-4

# Per-component sums needed for one EM iteration: weight, first and second moments, and log density.
_SUFFICIENT_STATS = ("w", "x", "y", "xx", "yy", "xy", "log_density")
_RESULT_SCHEMA = "component_no int, weight double, mean_x double, mean_y double, var_x double, var_y double, cov_xy double"


class Mixture(NamedTuple):
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def sums(self, points: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Run the E-step: return ``_SUFFICIENT_STATS`` per component, with moments taken about its current mean."""
        dx, dy = (points[:, axis] - self.means[:, axis, None] for axis in (0, 1))
        precision = np.linalg.inv(self.covariances)[..., None]
        mahalanobis_sq = (
            precision[:, 0, 0] * dx * dx
            + 2 * precision[:, 0, 1] * dx * dy
            + precision[:, 1, 1] * dy * dy
        )
        log_scale = (
            np.log(self.weights / (2 * np.pi))
            - np.linalg.slogdet(self.covariances)[1] / 2
        )
        log_probs = log_scale[:, None] - mahalanobis_sq / 2
        max_log_prob = log_probs.max(axis=0)
        scaled_probs = np.exp(log_probs - max_log_prob)
        responsibilities = scaled_probs * (counts / scaled_probs.sum(axis=0))
        terms = (
            1.0,
            dx,
            dy,
            dx * dx,
            dy * dy,
            dx * dy,
            max_log_prob + np.log(scaled_probs.sum(axis=0)),
        )
        return np.column_stack(
            [(responsibilities * term).sum(axis=1) for term in terms]
        )

    def refit(self, stats: np.ndarray) -> "Mixture":
        """Run the M-step. Clipping eigenvalues to the variance floor gives the exact constrained solution."""
        mass = np.maximum(stats[:, 0], 1e-9)
        x, y, xx, yy, xy = (stats[:, 1:6] / mass[:, None]).T
        raw_covariances = np.array(
            [[xx - x * x, xy - x * y], [xy - x * y, yy - y * y]]
        ).transpose(2, 0, 1)
        variances, eigenvectors = np.linalg.eigh(raw_covariances)
        # The margin keeps variances above the floor despite rounding error in the matrix product below.
        variances = np.maximum(
            variances, MIN_VARIANCE + 1e-3 + 1e-12 * variances[:, 1:]
        )
        covariances = (eigenvectors * variances[:, None, :]) @ eigenvectors.transpose(
            0, 2, 1
        )
        return Mixture(
            mass / mass.sum(), self.means + np.column_stack([x, y]), covariances
        )


def fit_mixture(
    points: DataFrame,
    num_components: int,
    max_passes: int = MAX_PASSES,
    min_gain: float = MIN_GAIN,
) -> Mixture | None:
    """Fit a Gaussian mixture to ``(x, y)`` points, or return None if there are fewer points than components.

    Initialisation and every pass scan all points but collect only a few sums per component. Fitting stops when a
    pass gains less than ``min_gain``, and logs a warning if ``max_passes`` is reached first.
    """
    point_counts = checkpoint(count_by(points, "x", "y"))
    num_points = point_counts.agg(total("n")).first()[0]
    if num_points < num_components:
        return None
    mixture = _init_from_strips(points, num_points, num_components)
    log_likelihood = -np.inf
    for _ in range(max_passes):
        stats = _compute_sufficient_stats(point_counts, mixture)
        mixture = mixture.refit(stats)
        prev_log_likelihood = log_likelihood
        log_likelihood = stats[:, -1].sum() / stats[:, 0].sum()
        if log_likelihood - prev_log_likelihood < min_gain:
            return mixture
    logger.warning("The mixture had not converged after %d passes", max_passes)
    return mixture


def _init_from_strips(
    points: DataFrame, num_points: int, num_components: int
) -> Mixture:
    """Split the points into equal-count strips from south to north and initialise one component per strip."""
    strip = expr(f"(row_no - 1) * {num_components} div {num_points}").alias("strip")
    moments = [
        count("*"),
        avg("x"),
        avg("y"),
        var_pop("x"),
        var_pop("y"),
        covar_pop("x", "y"),
    ]
    strips = np.array(
        sorted(number_rows(points, ["y", "x"]).groupBy(strip).agg(*moments).collect())
    )
    counts = strips[:, 1:2]
    means = strips[:, 2:4]
    covs = strips[:, 4:]
    return Mixture(np.empty(0), means, np.empty(0)).refit(
        np.hstack([counts, np.zeros_like(means), counts * covs])
    )


def _compute_sufficient_stats(points: DataFrame, mixture: Mixture) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats = np.zeros((len(mixture.weights), len(_SUFFICIENT_STATS)))
        for batch in batches:
            x, y, n = (column.to_numpy().astype(float) for column in batch.columns)
            stats += mixture.sums(np.column_stack([x, y]), n)
        yield pa.record_batch(
            {
                "component": np.arange(len(stats)),
                **dict(zip(_SUFFICIENT_STATS, stats.T)),
            }
        )

    schema = ", ".join(
        ["component long", *(f"{name} double" for name in _SUFFICIENT_STATS)]
    )
    totals = (
        points.select("x", "y", "n")
        .mapInArrow(sum_partition, schema)
        .groupBy("component")
        .sum(*_SUFFICIENT_STATS)
    )
    return np.array(sorted(totals.collect()))[:, 1:]


def location_mixture(
    spark: SparkSession,
    data_dir: str,
    components: int = 8,
    max_passes: int = MAX_PASSES,
    min_gain: float = MIN_GAIN,
) -> DataFrame:
    """Return the Gaussian components of incident locations, in feet on the local plane, by descending weight."""
    points = select_plane_points(read_table(spark, data_dir, "incidents"))
    fitted = zip(*(fit_mixture(points, components, max_passes, min_gain) or ()))
    rows = [
        (number, weight, *mean, *covariance.diagonal(), covariance[0, 1])
        for number, (weight, mean, covariance) in enumerate(
            sorted(fitted, key=lambda params: -params[0]), start=1
        )
    ]
    return table_from_rows(spark, rows, _RESULT_SCHEMA)
