"""Forecast monthly incident counts per district."""

from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, zeroifnull

from blotter.operators.grouping import count_by
from blotter.sources.tables import read_table
from blotter.workspace import checkpoint

# Half-life of the exponentially decaying weights on past months.
HALF_LIFE_MONTHS = 72
# Trends tend to flatten, so only this fraction of the annual trend is applied to the forecast year.
TREND_DAMPING = 0.75
RECORDED_SHARE = 0.1

# Prior standard deviations of a district's annual trend and seasonal factors, relative to the city's.
_TREND_SPREAD = 0.01
_SEASON_SPREAD = 0.03
# A city total is an outlier if it deviates from its expected value by more than this share plus three standard errors.
_OUTLIER_SHARE = 0.15
# A changepoint requires a level shift above this factor and a log-likelihood ratio above this threshold.
_BREAK_FACTOR = 1.3
_BREAK_EVIDENCE = 9
# To rule out outliers, require this many months after a changepoint, with this share of them closer to the new level.
_BREAK_MONTHS = 3
_BREAK_AGREEMENT = 0.75
# One month is enough if the lower level is under this share of the higher: the district opened or closed.
_CLOSED_SHARE = 0.01


class _CityBaseline(NamedTuple):
    """The city's fitted ``curve`` (history plus twelve months) and outlier correction factors, ``trust`` (history)."""

    first_month: int
    curve: np.ndarray
    trust: np.ndarray


def forecast_district_counts(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    recorded_share: float = RECORDED_SHARE,
) -> DataFrame:
    """Forecast each district's monthly incident counts for ``year`` from prior years, alongside the actual counts.

    City totals provide a shared trend and seasonality. Each district gets its own level, while its trend and
    seasonality are shrunk towards the city's, more so for small counts. A district that was opened, closed,
    renamed or redrawn is forecast only from the months since that changepoint.

    The history starts at the first month whose total exceeds ``recorded_share`` of the recent monthly median, so
    that a few misdated incidents do not add empty decades. With 0, it starts at the first incident.
    """
    incidents = (
        read_table(spark, data_dir, "incidents")
        .select("id", "district", "occurred_on")
        .dropna()
        .distinct()
    )
    month_offset = (
        (F.year("occurred_on") - year) * 12 + F.month("occurred_on") - 1
    ).alias("month")
    counts = checkpoint(count_by(incidents, "district", month_offset))
    forecast = forecast_months(counts.filter(col("month") < 0), recorded_share)
    return forecast.join(counts, ["district", "month"], "left").select(
        "district",
        add_months(lit(date(year, 1, 1)), col("month")).alias("month_start"),
        zeroifnull("n").alias("n_actual"),
        "n_forecast",
    )


def forecast_months(
    history: DataFrame, recorded_share: float = RECORDED_SHARE
) -> DataFrame:
    """Return ``(district, month, n_forecast)`` for months 0 to 11, given ``(district, month, n)`` for months below 0.

    The collected city totals and each district's group have at most one row per month, regardless of data volume.
    """
    totals_by_month = dict(history.groupBy("month").agg(F.sum("n")).collect())
    past_months = np.arange(min(totals_by_month, default=-1), 0)
    totals = np.array(
        [totals_by_month.get(month, 0) for month in past_months], dtype=float
    )
    curve, cleaned_totals = fit_city_curve(past_months, totals, recorded_share)
    city = _CityBaseline(past_months[0], curve, cleaned_totals / np.maximum(totals, 1))

    def forecast_district(counts: pa.Table) -> pa.Table:
        observed = np.bincount(
            counts["month"].to_numpy() - city.first_month,
            counts["n"].to_numpy(),
            len(city.trust),
        )
        district = pa.repeat(counts["district"][0], 12)
        months = np.arange(12, dtype=np.int32)
        return pa.table(
            {
                "district": district,
                "month": months,
                "n_forecast": _forecast_next_year(observed, city),
            }
        )

    return history.groupBy("district").applyInArrow(
        forecast_district, "district string, month int, n_forecast double"
    )


def _forecast_next_year(counts: np.ndarray, city: _CityBaseline) -> np.ndarray:
    """Forecast a district's next twelve months from its monthly counts.

    Recency-weighted counts give the district's level, its trend relative to the city, and its seasonal factors.
    Each deviation from the city is shrunk according to its prior standard deviation.
    """
    months = np.arange(city.first_month, 12)
    counts = counts * city.trust
    weights = 0.5 ** (-months[:-12] / HALF_LIFE_MONTHS)
    weights[: _find_last_changepoint(counts, city.curve[:-12])] = 0
    normalised_curve = city.curve / (weights @ city.curve[:-12] or 1.0)
    weighted_counts = weights * counts
    share = weights * normalised_curve[:-12]
    level = weighted_counts.sum()
    years = (months - share @ months[:-12]) / 12
    trend = (
        weighted_counts
        @ years[:-12]
        / (level * (share @ years[:-12] ** 2) + _TREND_SPREAD**-2)
    )
    season_counts, season_share = (
        np.bincount(months[:-12] % 12, values, 12)
        for values in (weighted_counts, share)
    )
    seasonal_factors = (season_counts + _SEASON_SPREAD**-2) / (
        level * season_share + _SEASON_SPREAD**-2
    )
    return (
        level
        * normalised_curve[-12:]
        * seasonal_factors
        * np.maximum(1 + trend * years[-12:], 0)
    )


def _find_last_changepoint(counts: np.ndarray, curve: np.ndarray) -> int:
    """Return the month index of the last level shift in a district's share of the city, using binary segmentation."""
    months = np.flatnonzero(curve > 0)
    while len(months) > 1 and (segment_total := counts[months].sum()):
        observed = counts[months]
        expected = curve[months] * (segment_total / curve[months].sum())
        before = np.cumsum(observed)[:-1], np.cumsum(expected)[:-1]
        after = np.cumsum(observed[:0:-1])[::-1], np.cumsum(expected[:0:-1])[::-1]
        old = before[0] / before[1]
        new = after[0] / after[1]
        log_lr = sum(
            n * np.log(np.where(n > 0, n / mean, 1)) for n, mean in (before, after)
        )
        is_candidate = (log_lr > _BREAK_EVIDENCE) & (
            np.maximum(old, new) > _BREAK_FACTOR * np.minimum(old, new)
        )
        for split in sorted(
            np.flatnonzero(is_candidate), key=lambda split: -log_lr[split]
        ):
            ratios_after = (observed / expected)[split + 1 :]
            agreement = np.mean(
                np.abs(ratios_after - new[split]) < np.abs(ratios_after - old[split])
            )
            opens_or_closes = min(old[split], new[split]) < _CLOSED_SHARE * max(
                old[split], new[split]
            )
            if agreement >= _BREAK_AGREEMENT and (
                len(ratios_after) >= _BREAK_MONTHS or opens_or_closes
            ):
                months = months[split + 1 :]
                break
        else:
            break
    return months[0] if len(months) else 0


def fit_city_curve(
    months: np.ndarray, totals: np.ndarray, recorded_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an exponential trend with multiplicative seasonality to consecutive monthly totals, ignoring outliers.

    Returns the curve over those months plus twelve more, and the totals with outliers replaced by expected values.
    """
    # Exclude months before data coverage starts, which a few misdated incidents can add to the history.
    is_recorded = np.maximum.accumulate(
        totals > np.median(totals[-24:]) * recorded_share
    )
    # Seasonal Theil-Sen estimator: the median slope between the same calendar month of different years.
    log_totals = np.log(totals[is_recorded] + 0.5)
    slopes = [
        (log_totals[lag:] - log_totals[:-lag]) / lag
        for lag in range(12, len(log_totals), 12)
    ]
    slope = np.median(np.concatenate(slopes)) if slopes else 0.0
    all_months = np.append(months, months[-1] + 1 + np.arange(12))
    trend = np.zeros(len(all_months))
    elapsed = np.where(
        all_months < 0, all_months, all_months - 12 * (1 - TREND_DAMPING)
    )
    np.exp(
        slope * elapsed,
        out=trend,
        where=np.append(is_recorded, np.ones(12, dtype=bool)),
    )

    cleaned = np.where(is_recorded, totals, 0.0)
    seasonal_factors = np.full(12, cleaned.sum() / (trend[:-12].sum() or 1.0))
    for season in np.unique(months[is_recorded] % 12):
        in_season = is_recorded & (months % 12 == season)
        scale = trend[:-12][in_season]
        expected = np.median(totals[in_season] / scale) * scale
        tolerance = _OUTLIER_SHARE * expected + 3 * np.sqrt(expected + 1)
        cleaned[in_season] = np.where(
            np.abs(totals[in_season] - expected) > tolerance,
            expected,
            totals[in_season],
        )
        seasonal_factors[season] = cleaned[in_season].sum() / scale.sum()
    return trend * seasonal_factors[all_months % 12], cleaned
