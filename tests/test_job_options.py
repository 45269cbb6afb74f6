"""Tests for custom job parameters and for consistency between job results."""

import math
from datetime import date

import pytest

from blotter.functions.geo import Point
from blotter.plans.density import (
    DistanceBand,
    density_decay_fit,
    distance_band_density,
    radial_density,
)
from blotter.plans.enrichment import extract_index_incidents
from blotter.plans.hotspots import kernel_density_grid
from blotter.plans.quality import match_miskeyed_blocks
from tests.support import KM_PER_DEGREE, assert_same_rows, code, write_tables


def write_meridian_incidents(tmp_path, distances_km):
    incidents = [
        dict(
            id=str(index),
            iucr="0110",
            occurred_on=date(2020, 1, 1),
            latitude=km / KM_PER_DEGREE,
            longitude=0.0,
        )
        for index, km in enumerate(distances_km)
    ]
    return write_tables(tmp_path, incidents=incidents, offence_codes=[code("0110")])


def test_supports_overlapping_and_empty_bands(spark, tmp_path):
    data_dir = write_meridian_incidents(tmp_path, [0.5, 1.5, 2.5, 7.5])
    bands = [
        DistanceBand("near", 0, 2),
        DistanceBand("wide", 1, 4),
        DistanceBand("empty", 4, 5),
    ]
    expected = [
        ("near", 0, 2, 2, 2 / (4 * math.pi)),
        ("wide", 1, 4, 2, 2 / (15 * math.pi)),
        ("empty", 4, 5, 0, 0.0),
    ]
    assert_same_rows(
        distance_band_density(spark, data_dir, bands, Point(0, 0)), expected
    )
    with pytest.raises(ValueError):
        distance_band_density(spark, data_dir, [DistanceBand("backwards", 3, 1)])


def test_density_with_custom_ring_width_and_earth_radius(spark, tmp_path):
    data_dir = write_meridian_incidents(tmp_path, [0.1, 0.6, 0.7])
    doubled_radius_km = 2 * KM_PER_DEGREE * 180 / math.pi
    density = radial_density(
        spark,
        data_dir,
        centre=Point(0, 0),
        ring_width_km=0.5,
        earth_radius_km=doubled_radius_km,
    )
    assert_same_rows(
        density, [(0, 1, 1 / (0.25 * math.pi)), (2, 2, 2 / (1.25 * math.pi))]
    )


def test_truncated_block_matches_if_prefix_is_unique(spark, tmp_path):
    street_blocks = [{"block": name} for name in ("12 N OAK STREET", "12 N ELM STREET")]
    data_dir = write_tables(
        tmp_path,
        incidents=[{"block": "12 N O"}, {"block": "12 N"}],
        street_blocks=street_blocks,
    )
    expected = [
        ("12 N O", 1, "cut short", "12 N OAK STREET"),
        ("12 N", 1, "cut short", None),
    ]
    assert_same_rows(match_miskeyed_blocks(spark, data_dir), expected)


def test_density_with_custom_centre(spark, tmp_path):
    density = radial_density(
        spark, write_meridian_incidents(tmp_path, [0.5, -0.5, 2.5]), centre=Point(0, 0)
    )
    assert_same_rows(density, [(0, 2, 2 / math.pi), (2, 1, 1 / (5 * math.pi))])


def test_uniform_density_has_zero_decay_and_null_r_squared(spark, tmp_path):
    distances = [
        sign * (ring + 0.5)
        for ring in range(4)
        for sign in (-1, 1)
        for _ in range(2 * ring + 1)
    ]
    assert_same_rows(
        density_decay_fit(spark, write_meridian_incidents(tmp_path, distances)),
        [(2020, 4, 2 / math.pi, 0.0, None)],
    )


def test_extract_row_count_matches_radial_density_total(spark, sample_dir):
    expected_count = sum(row.n for row in radial_density(spark, sample_dir).collect())
    assert extract_index_incidents(spark, sample_dir).count() == expected_count


def test_fine_kernel_density_grid_integrates_to_incident_count(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, incidents=[{"id": "1", "x_coordinate": -17, "y_coordinate": 4}] * 3
    )
    cells = kernel_density_grid(spark, data_dir, side_ft=35, bandwidth_ft=600).collect()
    assert sum(cell.density_per_km2 for cell in cells) * (
        35 * 0.0003048
    ) ** 2 == pytest.approx(3, rel=1e-3)


def test_miskeyed_block_matching_for_each_error_type(spark, tmp_path):
    main = "001XX N MAIN ST"
    oak = "002XX W OAK AVENUE"
    # The misspellings are synthetic test data.
    expected = {
        " 001xx n  Main St": ("case or spaces", main),
        "001XX N MÄIN ST": ("one typo", main),
        "001XX N MAN ST": ("one typo", main),
        "001XX N MAIN STT": ("one typo", main),
        "001XX N MIAN ST": ("one typo", main),
        "002XX W OAK AV": ("cut short", oak),
        "001XX E MAIN ST": ("one typo", None),
        "003XX N MAIN ST": (None, None),
        "002XX W": ("cut short", "002XX W OAK AVENUE"),
        "long " * 5000: (None, None),
    }
    incidents = [
        {"id": str(index), "block": block}
        for index, block in enumerate([main, *expected])
    ]
    street_blocks = [{"block": block} for block in (main, oak, "001XX S MAIN ST")]
    matches = match_miskeyed_blocks(
        spark, write_tables(tmp_path, incidents=incidents, street_blocks=street_blocks)
    )
    assert_same_rows(matches, [(block, 1, *match) for block, match in expected.items()])
