"""Verify that the models outperform simple baselines on held-out data, without data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from blotter.models.areas import impute_community_area
from blotter.models.arrests import predict_arrest
from blotter.models.cluster_scan import emerging_cluster_scan
from blotter.models.codes import predict_index_flag, suggest_missing_codes
from blotter.models.forecast import forecast_district_counts, forecast_months
from blotter.models.mixture import MIN_VARIANCE, location_mixture
from blotter.plans.populations_sql import LOCATED, PLANE_POINTS
from blotter.sources.tables import table_from_rows
from tests import awkward
from tests.support import assert_same_rows, code, assign_ids, query, write_tables

# Minimum sample size for accuracy assertions; smaller datasets have too little training data.
SAMPLE_SIZE = 5000


def mode_by_key(pairs):
    counts_by_key = defaultdict(Counter)
    for key, value in pairs:
        counts_by_key[key][value] += 1
    return {
        key: min(counts, key=lambda value: (-counts[value], value))
        for key, counts in counts_by_key.items()
    }


def test_arrest_model_outperforms_offence_group_baseline(spark, data_dir):
    rows = query(
        data_dir,
        "SELECT DISTINCT id, arrest, primary_type, year(occurred_on) FROM incidents",
    )
    training = [row for row in rows if row[3] and row[3] < 2023 and row[1] is not None]
    holdout = [row for row in rows if row[3] and row[3] >= 2023]
    result = predict_arrest(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in result], [row[:2] for row in holdout])
    assert all(0 < row.arrest_probability < 1 for row in result)

    def log_loss(outcomes):
        return fmean(
            -math.log(p if arrest else 1 - p)
            for arrest, p in outcomes
            if arrest is not None
        )

    if len(training) >= SAMPLE_SIZE:
        totals = Counter(row[2] for row in training)
        arrests = Counter(row[2] for row in training if row[1])
        baseline = log_loss(
            (row[1], (arrests[row[2]] + 1) / (totals[row[2]] + 2)) for row in holdout
        )
        assert log_loss(row[1:] for row in result) < baseline


def test_arrest_model_does_not_leak_holdout_labels(spark, awkward_dir, tmp_path):
    flipped = [
        (
            {**row, "arrest": not row.get("arrest")}
            if row.get("occurred_on", date.min).year >= 2023
            else row
        )
        for row in awkward.tables()["incidents"]
    ]
    flipped_dir = write_tables(tmp_path, incidents=flipped)
    assert_same_rows(
        *(
            predict_arrest(spark, path).drop("arrest")
            for path in (awkward_dir, flipped_dir)
        )
    )


def test_arrest_model_runs_in_session_with_prior_observation(spark, tmp_path):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    incidents = assign_ids(
        {
            "primary_type": primary_type,
            "arrest": primary_type == "NARCOTICS",
            "occurred_on": date(year, 1, 1),
        }
        for primary_type in ("NARCOTICS", "THEFT")
        for year in range(2013, 2024)
    )
    result = predict_arrest(session, write_tables(tmp_path, incidents=incidents))
    assert_same_rows(
        result.selectExpr("arrest", "arrest_probability > 0.5"),
        [(True, True), (False, False)],
    )


def test_suggested_codes_are_at_least_as_accurate_as_exact_match_baseline(
    spark, data_dir
):
    sql = """SELECT DISTINCT id, iucr, coalesce(iucr IN (SELECT code FROM offence_codes), false),
                    coalesce(occurred_on < '2024-01-01', false), coalesce(primary_type, ''), coalesce(description, '')
             FROM incidents"""
    rows = query(data_dir, sql)
    training, holdout = (
        [row for row in rows if (row[2] and row[3]) == is_training]
        for is_training in (True, False)
    )
    result = suggest_missing_codes(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in result], [row[:3] for row in holdout])
    assert {row.suggested_code for row in result} <= {row[1] for row in training}
    if len(training) >= SAMPLE_SIZE:
        code_by_text = mode_by_key((row[4:], row[1]) for row in training)
        baseline = sum(code_by_text.get(row[4:]) == row[1] for row in holdout if row[2])
        assert sum(row.suggested_code == row.iucr for row in result) >= baseline


def test_unseen_descriptions_are_classified_by_tokens(spark, tmp_path):
    day = date(2020, 1, 1)
    training = [
        {
            "iucr": "0820",
            "primary_type": "THEFT",
            "description": "OF A BICYCLE",
            "occurred_on": day,
        }
    ] * 3
    training += [
        {
            "iucr": "1010",
            "primary_type": "ARSON",
            "description": "OF A SHED",
            "occurred_on": day,
        }
    ] * 2
    holdout = [
        {"id": "recased", "primary_type": " arson", "description": "Of a shed "},
        {"id": "reworded", "primary_type": "ARSNO", "description": "GARDEN SHED"},
        {"id": "wordless"},
    ]
    data_dir = write_tables(
        tmp_path,
        incidents=assign_ids(training) + holdout,
        offence_codes=[code("0820"), code("1010")],
    )
    suggested = dict(
        suggest_missing_codes(spark, data_dir).select("id", "suggested_code").collect()
    )
    assert suggested == {"recased": "1010", "reworded": "1010", "wordless": "0820"}


def test_models_handle_empty_training_set(spark, tmp_path):
    incident = {
        "id": "1",
        "iucr": "0110",
        "occurred_on": date(2024, 5, 1),
        "latitude": 41.0,
        "longitude": -87.0,
    }
    data_dir = write_tables(tmp_path, incidents=[incident])
    assert_same_rows(
        suggest_missing_codes(spark, data_dir), [("1", "0110", False, None)]
    )
    assert_same_rows(impute_community_area(spark, data_dir), [("1", None, None)])
    assert_same_rows(predict_arrest(spark, data_dir), [("1", None, 0.5)])
    assert_same_rows(predict_index_flag(spark, data_dir), [("0110", None, 0.5)])
    assert forecast_district_counts(spark, data_dir).isEmpty()


def test_index_model_outperforms_offence_group_baseline(spark, data_dir):
    flags = dict(
        query(
            data_dir, "SELECT code, bool_or(is_index) FROM offence_codes GROUP BY code"
        )
    )
    groups = mode_by_key(
        query(
            data_dir,
            "SELECT iucr, coalesce(primary_type, '') FROM incidents WHERE iucr NOT NULL",
        )
    )
    result = predict_index_flag(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in result], [(iucr, flags.get(iucr)) for iucr in groups]
    )
    assert all(0 <= row.index_probability <= 1 for row in result)

    labelled = [row for row in result if row.is_index is not None]
    if len(labelled) >= 200:
        peer_labels = {
            a.iucr: [
                b.is_index
                for b in labelled
                if b != a and groups[b.iucr] == groups[a.iucr]
            ]
            for a in labelled
        }
        baseline = fmean(
            (fmean(peer_labels[row.iucr] or [0.5]) - row.is_index) ** 2
            for row in labelled
        )
        assert (
            fmean((row.index_probability - row.is_index) ** 2 for row in labelled)
            < baseline
        )


def test_index_model_scores_each_code_without_its_own_label(spark, tmp_path):
    incidents = assign_ids(
        {"iucr": iucr, "primary_type": "THEFT", "fbi_code": "06"} for iucr in "ABC"
    )
    scores = []
    for flag in (True, False):
        data_dir = write_tables(
            tmp_path / str(flag),
            incidents=incidents,
            offence_codes=[code("A", flag), code("B")],
        )
        scores.append(
            {
                row.iucr: row.index_probability
                for row in predict_index_flag(spark, data_dir).collect()
            }
        )
    assert scores[0]["A"] == scores[1]["A"]
    assert scores[0]["C"] > scores[1]["C"]


def test_area_imputation_outperforms_mode_per_beat_baseline(spark, data_dir):
    sql = f"""SELECT DISTINCT id, community_area, beat, latitude, longitude,
                     coalesce(community_area IS NOT NULL AND occurred_on < '2024-01-01', false) FROM {LOCATED}"""
    rows = query(data_dir, sql)
    training, holdout = (
        [row for row in rows if row[-1] == is_training] for is_training in (True, False)
    )
    result = impute_community_area(spark, data_dir).collect()
    predicted = {row.id: row.predicted_area for row in result}
    assert_same_rows([row[:2] for row in result], [row[:2] for row in holdout])
    assert set(predicted.values()) <= {row[1] for row in training}
    assert len({(*row[3:5], predicted[row[0]]) for row in holdout}) == len(
        {row[3:5] for row in holdout}
    )
    if len(training) >= SAMPLE_SIZE:
        area_by_beat = mode_by_key(
            (row[2], row[1]) for row in training if row[2] is not None
        )
        labelled = [row for row in holdout if row[1] is not None]
        assert sum(predicted[row[0]] == row[1] for row in labelled) > sum(
            area_by_beat.get(row[2]) == row[1] for row in labelled
        )


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    sql = """SELECT district, date_trunc('month', occurred_on)::DATE, count(DISTINCT id) FROM incidents
             WHERE district IS NOT NULL AND occurred_on IS NOT NULL GROUP BY ALL"""
    counts = Counter({row[:2]: row[2] for row in query(data_dir, sql)})
    districts = {district for district, month in counts if month.year < 2024}
    keys = [
        (district, date(2024, month, 1))
        for district in districts
        for month in range(1, 13)
    ]
    result = forecast_district_counts(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in result], [(*key, counts[key]) for key in keys])
    assert all(0 <= row.n_forecast < math.inf for row in result)
    if counts.total() >= SAMPLE_SIZE:
        baseline = sum(
            (counts[row.district, row.month_start.replace(year=2023)] - row.n_actual)
            ** 2
            for row in result
        )
        assert sum((row.n_forecast - row.n_actual) ** 2 for row in result) < baseline


def test_forecast_captures_trend_and_seasonality_despite_outliers(spark):
    def expected_count(level, month):
        return (
            level * 0.95 ** (month / 12) * (1 + 0.2 * math.sin(month * math.tau / 12))
        )

    levels = {"001": 4000, "002": 1000}
    history = {
        (name, month): round(expected_count(level, month))
        for name, level in levels.items()
        for month in range(-96, 0)
    }
    history |= {(name, -7): 30 * level for name, level in levels.items()} | {
        ("001", -1500): 1
    }
    df = table_from_rows(
        spark,
        [(*key, n) for key, n in history.items()],
        "district string, month int, n bigint",
    )
    for district, month, forecast in forecast_months(df).collect():
        assert forecast == pytest.approx(
            expected_count(levels[district], month), rel=0.04
        )


@pytest.mark.parametrize("change", [-60, -24, -12, -7, -2])
def test_forecast_handles_opened_closed_and_renamed_districts(spark, change):
    rng = np.random.default_rng(-change)
    counts = Counter()
    for month in range(-108, 12):
        changed_districts = (
            ["closed", "old name"]
            if month < change
            else ["opened", "new name", "also opened"]
        )
        for district in [*"abcdefghijkl", *changed_districts]:
            counts[district, month] = int(
                rng.poisson(40 * (1 + 0.2 * math.sin(month * math.tau / 12)))
            )
    counts["a", -1] *= 2
    df = table_from_rows(
        spark,
        [(*key, n) for key, n in counts.items()],
        "district string, month int, n bigint",
    )
    errors, naive_errors = Counter(), Counter()
    for district, month, n in forecast_months(df.filter("month < 0")).collect():
        errors[district] += (n - counts[district, month]) ** 2
        naive_errors[district] += (
            counts[district, month - 12] - counts[district, month]
        ) ** 2
    assert errors.total() < naive_errors.total()
    assert (
        errors["closed"] == errors["old name"] == 0
        and max(errors.values()) < 12 * 4 * 40
    )


def test_forecast_does_not_leak_holdout_year(spark, awkward_dir, tmp_path):
    training = [
        row
        for row in awkward.tables()["incidents"]
        if row.get("occurred_on", date.max).year < 2024
    ]
    training_dir = write_tables(tmp_path, incidents=training)
    assert_same_rows(
        *(
            forecast_district_counts(spark, path).drop("n_actual")
            for path in (awkward_dir, training_dir)
        )
    )


def mean_log_density(points, components):
    log_densities = []
    for weight, mean, covariance in components:
        offsets = points - mean
        mahalanobis_sq = np.einsum(
            "ij,ij->i", offsets @ np.linalg.inv(covariance), offsets
        )
        log_densities.append(
            math.log(weight / math.tau)
            - np.linalg.slogdet(covariance)[1] / 2
            - mahalanobis_sq / 2
        )
    return np.logaddexp.reduce(log_densities).mean()


def assert_good_mixture(spark, data_dir):
    points = np.array(
        query(data_dir, f"SELECT x, y FROM {PLANE_POINTS} ORDER BY y, x"), dtype=float
    )
    rows = location_mixture(spark, data_dir).collect()
    if len(points) < 8:
        assert rows == []
        return
    components = [
        (r.weight, r[2:4], np.array([[r.var_x, r.cov_xy], [r.cov_xy, r.var_y]]))
        for r in rows
    ]
    weights = [row.weight for row in rows]
    assert [row.component_no for row in rows] == list(range(1, 9))
    assert (
        weights == sorted(weights, reverse=True)
        and weights[-1] > 0
        and sum(weights) == pytest.approx(1)
    )
    assert all(
        np.linalg.eigvalsh(covariance)[0] >= 10_000 for _, _, covariance in components
    )
    baseline_components = [
        (
            len(strip) / len(points),
            strip.mean(axis=0),
            np.cov(strip.T, bias=True) + 10_000 * np.eye(2),
        )
        for strip in np.array_split(points, 8)
    ]
    assert (
        mean_log_density(points, components)
        >= mean_log_density(points, baseline_components) - 1e-6
    )


def test_mixture_fits_at_least_as_well_as_equal_count_strip_baseline(spark, data_dir):
    assert_good_mixture(spark, data_dir)


@pytest.mark.parametrize(
    "scattered, at_one_address", [(0, 7), (0, 8), (20_000, 10_000)]
)
def test_mixture_handles_duplicate_coordinates(
    spark, tmp_path, scattered, at_one_address
):
    points = (
        np.random.default_rng(0)
        .normal(800_000, 20_000, (scattered, 2))
        .astype(int)
        .tolist()
    )
    points += [(810_000, 795_000)] * at_one_address
    incidents = assign_ids({"x_coordinate": x, "y_coordinate": y} for x, y in points)
    assert_good_mixture(spark, write_tables(tmp_path, incidents=incidents))


def test_mixture_em_step_uses_all_points_and_logs_non_convergence(
    spark, tmp_path, caplog
):
    points = np.random.default_rng(1).normal(800_000, 20_000, (16_000, 2)).astype(int)
    incidents = assign_ids(
        {"x_coordinate": x, "y_coordinate": y} for x, y in points.tolist()
    )
    components = location_mixture(
        spark, write_tables(tmp_path, incidents=incidents), max_passes=1
    ).collect()
    assert "had not converged after 1 passes" in caplog.text

    likelihoods = []
    for strip in np.split(points[np.lexsort(points.T)], 8):
        offsets = points - strip.mean(axis=0)
        covariance = np.cov(strip.T, bias=True)
        assert np.linalg.eigvalsh(covariance)[0] > MIN_VARIANCE
        mahalanobis_sq = np.einsum(
            "ij,ij->i", offsets @ np.linalg.inv(covariance), offsets
        )
        likelihoods.append(
            np.exp(-mahalanobis_sq / 2) / math.sqrt(np.linalg.det(covariance))
        )
    weights = (likelihoods / np.sum(likelihoods, axis=0)).mean(axis=1)
    assert [row.weight for row in components] == pytest.approx(
        sorted(weights, reverse=True)
    )


def generate_offences(rng, n, x_range, y_range, days):
    return [
        {
            "iucr": "0110",
            "occurred_on": date(2024, 12, 31) - timedelta(rng.randrange(days)),
            "x_coordinate": rng.randrange(*x_range),
            "y_coordinate": rng.randrange(*y_range),
        }
        for _ in range(n)
    ]


def generate_baseline_offences(rng):
    """Generate offences with a persistent hotspot and a recent citywide increase; neither is an emerging cluster."""
    city, hotspot = (1, 30_000), (5000, 6000)
    specs = [
        (6000, city, 2000),
        (1500, hotspot, 2000),
        (400, city, 30),
        (100, hotspot, 30),
    ]
    return [
        offence
        for n, area, days in specs
        for offence in generate_offences(rng, n, area, area, days)
    ]


def test_cluster_scan_detects_only_injected_index_offence_clusters(spark, tmp_path):
    rng = random.Random(3)
    injected = generate_offences(rng, 40, (20_000, 21_000), (8000, 9000), 10)
    injected += generate_offences(rng, 25, (2000, 3000), (25_000, 26_000), 50)
    non_index = [
        {**row, "iucr": "0486"}
        for row in generate_offences(rng, 80, (12_000, 13_000), (12_000, 13_000), 10)
    ]
    incidents = assign_ids(generate_baseline_offences(rng) + injected + non_index)
    data_dir = write_tables(
        tmp_path, incidents=incidents, offence_codes=[code("0110"), code("0486", False)]
    )
    clusters = sorted(emerging_cluster_scan(spark, data_dir).collect())
    actual = [
        (
            row.centre_x,
            row.centre_y,
            (row.last_day - row.first_day).days + 1,
            row.significant,
        )
        for row in clusters
    ]
    assert actual == [(20_500, 8500, 14, True), (2500, 25_500, 60, True)]


def test_cluster_scan_detects_nearby_clusters_despite_outlier_dates(spark, tmp_path):
    rng = random.Random(5)
    injected = [
        generate_offences(rng, n, (x, x + 1000), (20_000, 21_000), 10)
        for n, x in ((150, 15_000), (25, 20_000))
    ]
    incidents = generate_baseline_offences(rng) + injected[0] + injected[1]
    outliers = [
        {**incidents[0], "occurred_on": date(year, 6, 1)}
        for year in (2025, 2042, 2042, 9999)
    ]
    results = []
    for name, rows in (("clean", incidents), ("misdated", incidents + outliers)):
        data_dir = write_tables(
            tmp_path / name, incidents=assign_ids(rows), offence_codes=[code("0110")]
        )
        results.append(sorted(emerging_cluster_scan(spark, data_dir).collect()))
    assert [row[1:4] for row in results[0]] == [
        (15_500, 20_500, 500),
        (20_500, 20_500, 500),
    ]
    assert results[1] == results[0]


def test_cluster_scan_supports_custom_radii_periods_and_pending_reports(
    spark, tmp_path
):
    rng = random.Random(6)
    wide_cluster = generate_offences(rng, 900, (17_000, 25_000), (17_000, 25_000), 365)
    pending = [
        {"report_id": report_id, **report}
        for report_id, report in enumerate(wide_cluster)
    ]
    tables = {
        "incidents": assign_ids(generate_baseline_offences(rng)),
        "pending_reports": pending * 2,
        "offence_codes": [code("0110")],
    }
    options = {
        "radii_ft": [1000, 5000],
        "period_days": [30, 365],
        "include_pending": True,
    }
    top_cluster = min(
        emerging_cluster_scan(
            spark, write_tables(tmp_path, **tables), **options
        ).collect()
    )
    assert (top_cluster.radius_ft, top_cluster.first_day, top_cluster.significant) == (
        5000,
        date(2024, 1, 2),
        True,
    )
    assert top_cluster.n_observed < 1200


def test_cluster_scan_has_no_false_positives_from_duplicates_or_noise(spark, tmp_path):
    incidents = assign_ids(generate_baseline_offences(random.Random(4)))
    data_dir = write_tables(
        tmp_path,
        incidents=incidents + incidents[-150:-149] * 50,
        offence_codes=[code("0110")] * 3,
    )
    assert [
        row.significant for row in emerging_cluster_scan(spark, data_dir).collect()
    ] == [False]


def test_cluster_counts_match_brute_force_counts(spark, data_dir):
    sql = """SELECT DISTINCT id, floor(x_coordinate / 1000) * 1000 + 500, floor(y_coordinate / 1000) * 1000 + 500,
                    occurred_on
             FROM incidents SEMI JOIN offence_codes ON code = iucr AND is_index
             WHERE x_coordinate <> 0 OR y_coordinate <> 0"""
    complete_rows = [row for row in query(data_dir, sql) if None not in row]
    for cluster in emerging_cluster_scan(spark, data_dir).collect():
        population = [row for row in complete_rows if row[3] <= cluster.last_day]
        assert len(population) > 0.99 * len(complete_rows)
        in_radius = [
            row
            for row in population
            if math.dist(row[1:3], cluster[1:3]) <= cluster.radius_ft
        ]
        in_period = [row for row in population if row[3] >= cluster.first_day]
        assert cluster.n_observed == len(set(in_radius) & set(in_period))
        assert cluster.n_expected == pytest.approx(
            len(in_radius) * len(in_period) / len(population)
        )
