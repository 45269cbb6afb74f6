"""The approximate jobs match the exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from blotter.plans.estimates import (
    approx_distance_quantiles,
    approx_distinct_cases,
    approx_hot_keys,
    sampled_radial_density,
)
from blotter.plans.populations_sql import DISTANCE_FROM_CENTROID, LOCATED
from blotter.session import scoped_settings
from blotter.streaming.incidents_sql import STREAM_RADIAL_DENSITY
from tests.support import assert_same_rows, query, write_tables


@pytest.fixture(scope="module")
def many_values_dir(tmp_path_factory):
    """Write a dataset whose cardinality is too high for any of the sketches to represent exactly."""
    incidents = [
        {
            "id": str(index),
            "case_number": f"C{index}",
            "block": (
                f"HOT {index % 1000}"
                if index % 1000 < 10 or index % 3 == 0
                else f"B{index}"
            ),
            "iucr": "0110" if index % 200 == 0 else str(index),
            "latitude": 41 + index * 7919 % 100_003 / 1e5,
            "longitude": -87.7,
        }
        for index in range(90_000)
    ]
    return write_tables(tmp_path_factory.mktemp("many-values"), incidents=incidents)


@pytest.fixture(params=["sample", "awkward", "empty", "many_values"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """SELECT district, occurred_year, count(*), count(DISTINCT case_number), count(DISTINCT block)
             FROM incidents GROUP BY ALL"""
    exact = {row[:3]: row[3:] for row in query(data_dir, sql)}
    estimated = {
        row[:3]: row[3:] for row in approx_distinct_cases(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, counts in exact.items():
        for estimate, count in zip(estimated[group], counts):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_percentiles_are_within_rank_error_bound(spark, data_dir):
    distances = sorted(
        km
        for (km,) in query(data_dir, f"SELECT {DISTANCE_FROM_CENTROID} FROM {LOCATED}")
    )
    rows = sorted(approx_distance_quantiles(spark, data_dir).collect())
    n = len(distances)
    assert [row[:2] for row in rows] == [(percent, n) for percent in range(1, 100) if n]
    assert rows == sorted(rows, key=lambda row: row.distance_km)
    for percent, _, km in rows:
        assert bisect_left(distances, km - 1e-6) <= (percent + 0.1) / 100 * n + 1
        assert bisect_right(distances, km + 1e-6) >= (percent - 0.1) / 100 * n - 1


def test_reports_hot_keys_and_excludes_infrequent_keys(spark, data_dir):
    ((n,),) = query(data_dir, "SELECT count(*) FROM incidents")
    exact = {
        (column, value): count
        for column in ("iucr", "block")
        for value, count in query(
            data_dir, f"SELECT {column}, count(*) FROM incidents GROUP BY 1"
        )
        if value is not None
    }
    reported = {
        row[:2]: row.approx_rows for row in approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.004 * n
    } <= reported.keys()
    for key, estimate in reported.items():
        assert exact[key] >= 0.002 * n
        assert abs(estimate - exact[key]) <= math.ceil(0.001 * n)


def test_sampled_counts_are_about_ten_percent_of_exact_counts(spark, data_dir):
    exact = {ring: n for ring, n, _ in query(data_dir, STREAM_RADIAL_DENSITY)}
    rows = sampled_radial_density(spark, data_dir).collect()
    sampled = {row.ring_km: row.n_sampled for row in rows}
    assert sampled.keys() <= exact.keys()
    pairs = [(sampled.get(ring, 0), n) for ring, n in exact.items()] + [
        (sum(sampled.values()), sum(exact.values()))
    ]
    assert all(
        abs(n_sampled - n / 10) <= 1.5 * math.sqrt(n) + 3 for n_sampled, n in pairs
    )
    for ring, n_sampled, density in rows:
        assert density == pytest.approx(10 * n_sampled / (math.pi * (2 * ring + 1)))


def test_sampling_is_independent_of_input_partitioning(spark, awkward_dir):
    expected = sampled_radial_density(spark, awkward_dir).collect()
    with scoped_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert_same_rows(sampled_radial_density(spark, awkward_dir), expected)
