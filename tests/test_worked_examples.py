"""Tests of jobs against hand-computed results and injected patterns, independent of the reference SQL."""

import math
import random
from datetime import date, timedelta
from itertools import combinations, permutations, product
from statistics import fmean, pvariance

import pytest

from blotter.plans.feed import reclassification_counts
from blotter.plans.hotspots import hotspot_backtest, hotspot_significance
from blotter.plans.near_repeats import near_repeat_significance
from blotter.plans.quality import incident_consistency_audit
from blotter.plans.trends import block_concentration
from tests.support import (
    KM_PER_DEGREE,
    assert_same_rows,
    code,
    assign_ids,
    write_tables,
)


def make_cell_incidents(x, y, n=1, **fields):
    return [
        {"x_coordinate": 1000 * x + 500, "y_coordinate": 1000 * y + 500, **fields}
    ] * n


def test_hotspot_scores_of_four_cells_in_a_row(spark, tmp_path):
    incidents = assign_ids(
        row for x, n in enumerate([1, 1, 3, 7]) for row in make_cell_incidents(x, 0, n)
    )
    last_cell = max(
        hotspot_significance(
            spark, write_tables(tmp_path, incidents=incidents)
        ).collect()
    )
    # The counts have mean 3 and variance 6. With the 7 capped at 3, they have mean 2 and variance 1.
    assert_same_rows(
        [last_cell],
        [(3, 0, 7, 2, 10, 4 / math.sqrt(6 * 4 / 3), 2 / math.sqrt(4 / 3), None)],
    )


def test_outlier_address_neither_creates_nor_masks_area_hotspot(spark, tmp_path):
    rng = random.Random(1)
    background_rows = [
        row
        for _ in range(9000)
        for row in make_cell_incidents(rng.randrange(30), rng.randrange(30))
    ]
    area_rows = [
        row
        for x, y in product((19, 20, 21), repeat=2)
        for row in make_cell_incidents(x, y, 15)
    ]
    data_dir = write_tables(
        tmp_path,
        incidents=assign_ids(
            background_rows + area_rows + make_cell_incidents(5, 5, 3000)
        ),
    )
    hotspots = {
        (row.cell_x, row.cell_y): row.hot
        for row in hotspot_significance(spark, data_dir).collect()
        if row.hot
    }
    assert [hotspots.pop(cell) for cell in product((4, 5, 6), repeat=2)] == [
        "address"
    ] * 9
    assert [hotspots.pop(cell) for cell in product((19, 20, 21), repeat=2)] == [
        "area"
    ] * 9
    assert sum(max(abs(x - 20), abs(y - 20)) > 2 for x, y in hotspots) <= 2


def make_offence(iucr, north_km, east_km, day_offset):
    location = {
        "latitude": north_km / KM_PER_DEGREE,
        "longitude": east_km / KM_PER_DEGREE,
    }
    return {
        "iucr": iucr,
        "occurred_on": date(2020, 1, 1) + timedelta(day_offset),
        **location,
    }


def test_knox_moments_match_exact_permutation_distribution(spark, tmp_path):
    positions_km = [0, 0.15, 0.3, 5, 5.1, 9]
    days = [0, 3, 9, 40, 42, 44]
    nearby_pairs = [
        pair
        for pair in combinations(range(6), 2)
        if positions_km[pair[1]] - positions_km[pair[0]] < 0.2
    ]
    counts = [
        sum(abs(permuted_days[i] - permuted_days[j]) <= 7 for i, j in nearby_pairs)
        for permuted_days in permutations(days)
    ]
    incidents = assign_ids(
        make_offence("0110", km, 0, day) for km, day in zip(positions_km, days)
    )
    (row,) = near_repeat_significance(
        spark, write_tables(tmp_path, incidents=incidents)
    ).collect()
    assert row[:5] == ("0110", 6, 5, 3, 3)
    assert row[5:8] == pytest.approx((fmean(counts), pvariance(counts), 3.0))


def test_knox_flags_near_repeats_but_not_independent_space_and_time_clusters(
    spark, tmp_path
):
    rng, incidents = random.Random(2), []

    def sample_location(cluster_fraction):
        return (
            (3, 3)
            if rng.random() < cluster_fraction
            else (rng.uniform(0, 20), rng.uniform(0, 20))
        )

    def sample_day(cluster_fraction):
        return rng.randrange(7 if rng.random() < cluster_fraction else 2000)

    for i in range(40):
        incidents += [
            make_offence(f"busy {i}", *sample_location(0.2), sample_day(0.2))
            for _ in range(300)
        ]
    incidents += [make_offence("lone pair", km, 0, 30 * km) for km in [0, *range(40)]]
    for _ in range(30):
        (north_km, east_km), first_day = sample_location(0), sample_day(0)
        incidents += [
            make_offence(
                "planted", north_km + 0.1 * step, east_km, first_day + 2 * step
            )
            for step in (0, 1)
        ]
        incidents += [
            make_offence("planted", *sample_location(0.02), sample_day(0.02))
            for _ in range(8)
        ]
    scores = near_repeat_significance(
        spark, write_tables(tmp_path, incidents=assign_ids(incidents))
    ).collect()
    assert [row.iucr for row in scores if row.z_score > 3] == ["planted"]
    assert (
        0.5
        < pvariance(row.z_score for row in scores if row.iucr.startswith("busy"))
        < 1.6
    )


def test_hotspot_backtest(spark, tmp_path):
    counts = {2020: [5, 3, 1, 0], 2021: [2, 4, 0, 4]}
    incidents = make_cell_incidents(9, 9, 50, iucr="0486", occurred_on=date(2020, 1, 1))
    for year, x in product(counts, range(4)):
        incidents += make_cell_incidents(
            x, 0, counts[year][x], iucr="0110", occurred_on=date(year, 1, 1)
        )
    data_dir = write_tables(
        tmp_path,
        incidents=assign_ids(incidents),
        offence_codes=[code("0110"), code("0486", False)],
    )
    expected = [(2021, 25, 10, 1, 2, 0.2, 0.8), (2021, 50, 10, 2, 6, 0.6, 1.2)]
    assert_same_rows(hotspot_backtest(spark, data_dir, [25, 50]), expected)


def test_block_concentration(spark, tmp_path):
    blocks = {2020: "AAAAAABBCD", 2021: "ABCD"}
    incidents = assign_ids(
        {"block": block, "occurred_on": date(year, 1, 1)}
        for year in blocks
        for block in blocks[year]
    )
    # In 2020 the six pairwise count differences sum to 16, so the Gini index is 16 / (4 blocks * 10 incidents).
    expected = [(2020, 10, 4, 1, 0.4), (2021, 4, 4, 2, 0.0)]
    assert_same_rows(
        block_concentration(spark, write_tables(tmp_path, incidents=incidents)),
        expected,
    )


def test_consistency_audit(spark, tmp_path):
    dates = {
        "occurred_on": date(2020, 5, 1),
        "occurred_year": 2020,
        "updated_on": date(2020, 5, 1),
    }
    location = {
        "latitude": 41.8,
        "longitude": -87.7,
        "location_text": "(41.8, -87.7)",
        "district": "007",
    }
    violations = {
        "year_matches_date": {"occurred_year": 2021},
        "updated_after_occurrence": {"updated_on": date(2020, 4, 30)},
        "district_keeps_its_zeros": {"district": "7"},
        "both_coordinates_or_neither": {"longitude": None},
        "position_in_the_city": {"latitude": 36.6, "location_text": "(36.6, -87.7)"},
        "position_also_on_the_plane": {"x_coordinate": 0, "y_coordinate": 0},
        "location_text_matches_position": {"location_text": "(41.9, -87.7)"},
    }
    (valid_row,) = make_cell_incidents(1, 1, id="sound", **dates, **location)
    data_dir = write_tables(
        tmp_path,
        incidents=[
            valid_row,
            *(valid_row | {"id": rule} | violations[rule] for rule in violations),
        ],
    )
    expected = [(rule, 7 if "position" in rule else 8, 1, rule) for rule in violations]
    assert_same_rows(incident_consistency_audit(spark, data_dir), expected)


def test_reclassification_counts(spark, tmp_path):
    code_changes = {
        "down": ("0110", "0486"),
        "up": (None, "0110"),
        "across": ("0110", "0130"),
        "same": ("0486", "0486"),
    }
    day = date(2020, 1, 2)
    stored_rows = [
        {"id": name, "district": "001", "iucr": old, "updated_on": day}
        for name, (old, _) in code_changes.items()
    ]
    stored_rows.append(
        {"id": "outdated", "district": "002", "iucr": "0110", "updated_on": day}
    )
    updates = [
        {"id": name, "district": "009", "iucr": new, "updated_on": day}
        for name, (_, new) in code_changes.items()
    ]
    updates += [
        {"id": "outdated", "iucr": "0486", "updated_on": date(2020, 1, 1)},
        {"id": "new", "iucr": "0110"},
    ]
    deliveries = [
        {"delivery_id": delivery_id, **row} for delivery_id, row in enumerate(updates)
    ]
    codes = [code("0110"), code("0130"), code("0486", False)]
    data_dir = write_tables(
        tmp_path,
        incidents=stored_rows * 2,
        incident_updates=deliveries,
        offence_codes=codes,
    )
    assert_same_rows(reclassification_counts(spark, data_dir), [("001", 4, 3, 1, 1)])
