"""Tests comparing the iterative and geometric jobs with brute-force implementations in plain Python."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product
from statistics import fmean

import numpy as np
import pytest

from blotter.plans.centres import median_centre, trimmed_centroid
from blotter.plans.hotspots import hotspot_clusters
from blotter.plans.locations import district_hulls, geohash_incidents
from blotter.plans.populations_sql import IS_LOCATED, LOCATED, PLANE_POINTS
from blotter.plans.stations import relocate_stations
from tests.support import (
    assert_same_rows,
    great_circle_km,
    find_connected_components,
    query,
    write_tables,
)


def read_positions(data_dir):
    return query(data_dir, f"SELECT latitude, longitude FROM {LOCATED}")


def read_district_points(data_dir):
    points = defaultdict(list)
    for district, x, y in query(data_dir, f"FROM {PLANE_POINTS}"):
        points[district].append((x, y))
    return points


def mean_position(points):
    return tuple(map(fmean, zip(*points)))


def make_planar_incidents(districts):
    points = [
        (district, x, y) for district, members in districts.items() for x, y in members
    ]
    return [
        {"id": str(index), "district": district, "x_coordinate": x, "y_coordinate": y}
        for index, (district, x, y) in enumerate(points)
    ]


def brute_force_trim(points):
    iterations = []
    while points and len(iterations) < 20:
        centre = mean_position(points)
        distances = [great_circle_km(centre, point) for point in points]
        rms = math.sqrt(fmean(distance**2 for distance in distances))
        inliers = [
            point for point, distance in zip(points, distances) if distance <= 3 * rms
        ]
        iterations.append(
            (len(iterations) + 1, len(points), *centre, rms, len(points) - len(inliers))
        )
        points = inliers if len(inliers) < len(points) else []
    return iterations


def test_trimmed_centroid(spark, data_dir):
    assert_same_rows(
        trimmed_centroid(spark, data_dir), brute_force_trim(read_positions(data_dir))
    )


def test_trimming_stops_after_twenty_iterations(spark, tmp_path):
    points = [(0.0, 0.0)] * 12 + [(80 / 2.2**step, 0.0) for step in range(60)]
    incidents = [
        {"id": str(index), "latitude": lat, "longitude": lon}
        for index, (lat, lon) in enumerate(points)
    ]
    expected = brute_force_trim(points)
    assert len(expected) == 20 and expected[-1][-1] > 0
    assert_same_rows(
        trimmed_centroid(spark, write_tables(tmp_path, incidents=incidents)), expected
    )


def test_relocate_stations(spark, data_dir):
    point_counts = Counter(read_positions(data_dir))
    stations = {
        row[0]: row[1:]
        for row in query(
            data_dir, f"SELECT #1, #3, #4 FROM stations WHERE {IS_LOCATED}"
        )
    }
    centres, clusters = dict(stations), {}
    for _ in range(10):
        clusters = {station: [] for station in centres}
        for point, n in point_counts.items():
            nearest = min(
                centres,
                key=lambda station: (great_circle_km(centres[station], point), station),
            )
            clusters[nearest] += [point] * n
        centres = {
            station: mean_position(clusters[station]) or centres[station]
            for station in centres
        }
    expected = [
        (
            station,
            *centre,
            len(clusters[station]),
            great_circle_km(stations[station], centre),
        )
        for station, centre in centres.items()
    ]
    assert_same_rows(relocate_stations(spark, data_dir), expected)


def mean_distance(points, x, y):
    return float(np.hypot(points[:, 0] - x, points[:, 1] - y).mean())


def ternary_search_minimum(function, low, high):
    """Return the minimum value of a univariate convex function using ternary search."""
    for _ in range(64):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (low, right) if function(left) < function(right) else (left, high)
    return function(low)


def assert_median_centres(spark, data_dir):
    districts = read_district_points(data_dir)
    rows = median_centre(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(district, len(points)) for district, points in districts.items()],
    )
    for row in rows:
        points = np.array(districts[row.district], dtype=float)
        (west, south), (east, north) = points.min(axis=0), points.max(axis=0)
        min_mean_distance = ternary_search_minimum(
            lambda x: ternary_search_minimum(
                lambda y: mean_distance(points, x, y), south, north
            ),
            west,
            east,
        )
        assert row.mean_distance_ft == pytest.approx(
            mean_distance(points, row.centre_x, row.centre_y), rel=1e-9
        )
        assert row.mean_distance_ft <= min_mean_distance * 1.0001
    return {row.district: row for row in rows}


def test_median_centre(spark, data_dir):
    assert_median_centres(spark, data_dir)


def test_median_centre_of_degenerate_districts(spark, tmp_path):
    rng = random.Random(1)
    cluster = [(rng.randrange(1, 50), rng.randrange(1, 50)) for _ in range(40)]
    districts = {
        "one spot": [(7, -9)] * 3,
        "two points": [(1, 1), (9, 7)],
        "a line": [(3 * step, 4 * step) for step in (1, 2, 3, 50, 1000)],
        "an obtuse corner": [(-1000, 10), (0, 1), (1000, 10)],
        "a heavy address": cluster + [(500, 500)] * 41,
        "two equal towns": cluster + [(x + 10**6, y) for x, y in cluster],
        "nearly equal towns": cluster + [(x + 10**6, y) for x, y in cluster[1:]],
        "a wild outlier": [*cluster, (2**31 - 1, 2**31 - 1)],
    }
    centres = assert_median_centres(
        spark, write_tables(tmp_path, incidents=make_planar_incidents(districts))
    )
    assert tuple(centres["one spot"])[2:] == (7.0, -9.0, 0.0)


def brute_force_hotspots(data_dir):
    cells = Counter(
        (x // 1000, y // 1000) for _, x, y in query(data_dir, f"FROM {PLANE_POINTS}")
    )
    dense = {cell for cell, n in cells.items() if n * len(cells) >= cells.total()}
    offsets = list(product((-1, 0, 1), repeat=2))
    edges = [
        ((x, y), (x + dx, y + dy))
        for x, y in dense
        for dx, dy in offsets
        if (x + dx, y + dy) in dense
    ]
    rows = []
    for hotspot in find_connected_components(edges):
        peak = min(hotspot, key=lambda cell: (-cells[cell], cell))
        rows += [
            (*cell, cells[cell], *peak, len(hotspot), sum(map(cells.get, hotspot)))
            for cell in hotspot
        ]
    return rows


def test_hotspot_clusters(spark, data_dir):
    assert_same_rows(hotspot_clusters(spark, data_dir), brute_force_hotspots(data_dir))


def test_long_chain_of_diagonal_neighbours_forms_one_hotspot(
    spark, tmp_path, as_if_large
):
    zigzag = [(1000 * step + 1, step % 2 * 1000 - 1) for step in range(-200, 200)]
    data_dir = write_tables(tmp_path, incidents=make_planar_incidents({"007": zigzag}))
    rows = hotspot_clusters(spark, data_dir).collect()
    assert {row.hotspot_cells for row in rows} == {400}
    assert_same_rows(rows, brute_force_hotspots(data_dir))


def cross_product(origin, a, b):
    return (a[0] - origin[0]) * (b[1] - origin[1]) - (a[1] - origin[1]) * (
        b[0] - origin[0]
    )


def gift_wrap_hull(points):
    """Return the convex hull vertices in counter-clockwise order using gift wrapping (Jarvis march)."""
    vertices = [min(points)]
    while len(set(points)) > 1:
        current = vertices[-1]
        candidate = next(point for point in points if point != current)
        for point in points:
            orientation = cross_product(current, candidate, point)
            if orientation < 0 or (
                orientation == 0
                and math.dist(current, point) > math.dist(current, candidate)
            ):
                candidate = point
        if candidate == vertices[0]:
            break
        vertices.append(candidate)
    return vertices


def test_district_hulls(spark, data_dir):
    expected = []
    for district, points in read_district_points(data_dir).items():
        vertices = gift_wrap_hull(points)
        area = (
            sum(
                cross_product((0, 0), a, b)
                for a, b in zip(vertices, vertices[1:] + vertices[:1])
            )
            / 2
        )
        expected.append((district, len(points), len(vertices), area))
    assert_same_rows(district_hulls(spark, data_dir), expected)


def test_hulls_of_degenerate_districts(spark, tmp_path):
    low, high = -(2**31), 2**31 - 1
    districts = {
        "point": [(5, 5)] * 4,
        "line": [(1, 1), (2, 2), (3, 3), (2, 2)],
        None: list(product((1, 2, 3), repeat=2)),
        "everything": list(product((low, 1, high), repeat=2)),
    }
    hulls = district_hulls(
        spark, write_tables(tmp_path, incidents=make_planar_incidents(districts))
    )
    expected = [
        ("point", 4, 1, 0.0),
        ("line", 4, 2, 0.0),
        (None, 9, 4, 4.0),
        ("everything", 9, 4, (high - low) ** 2.0),
    ]
    assert_same_rows(hulls, expected)


def encode_geohash_by_bisection(latitude, longitude):
    if (
        latitude is None
        or longitude is None
        or not (abs(latitude) <= 90 and abs(longitude) <= 180)
    ):
        return None
    intervals, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for bit in range(35):
        interval = intervals[bit % 2]
        in_upper_half = (longitude, latitude)[bit % 2] >= fmean(interval)
        interval[not in_upper_half] = fmean(interval)
        bits += str(int(in_upper_half))
    return "".join(
        "0123456789bcdefghjkmnpqrstuvwxyz"[int(bits[start : start + 5], 2)]
        for start in range(0, 35, 5)
    )


def test_geohash_incidents(spark, data_dir):
    rows = query(data_dir, "SELECT id, latitude, longitude FROM incidents")
    assert_same_rows(
        geohash_incidents(spark, data_dir),
        [(row[0], encode_geohash_by_bisection(*row[1:])) for row in rows],
    )


def test_geohash_on_cell_boundaries(spark, tmp_path):
    boundaries = [
        -180.0,
        -90.0,
        -45.0,
        math.nextafter(0, -1),
        0.0,
        180 / 2**17,
        math.nextafter(45, 0),
        45.0,
        90.0,
        180.0,
    ]
    points = [
        *combinations(boundaries, 2),
        *combinations(boundaries[::-1], 2),
        (0.0, 0.0),
        (57.64911, 10.40744),
    ]
    incidents = [
        {"id": str(point), "latitude": point[0], "longitude": point[1]}
        for point in points
    ]
    actual = dict(
        geohash_incidents(spark, write_tables(tmp_path, incidents=incidents)).collect()
    )
    assert actual == {
        str(point): encode_geohash_by_bisection(*point) for point in points
    }
    assert (actual["(0.0, 0.0)"], actual["(57.64911, 10.40744)"]) == (
        "s000000",
        "u4pruyd",
    )
