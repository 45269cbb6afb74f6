"""Tests that grid searches match brute force, including in dense clusters, at the antimeridian and near the pole."""

import random
from datetime import date, timedelta
from unittest import mock

import pytest

from blotter.operators.joins import lookup_join
from blotter.operators.nearest import join_centres_within, with_nearest_centre
from blotter.operators.neighbours import NeighbourSearch
from blotter.plans.near_repeats import (
    near_repeat_counts,
    near_repeat_series,
    near_repeat_significance,
)
from blotter.plans.near_repeats_sql import (
    NEAR_REPEAT_COUNTS,
    NEAR_REPEAT_SERIES,
    NEAR_REPEAT_SIGNIFICANCE,
)
from blotter.plans.stations import nearest_station, relocate_stations
from blotter.sources.tables import table_from_rows
from blotter.workspace import ScratchSpace
from tests.support import (
    KM_PER_DEGREE,
    assert_matches_sql,
    assert_same_rows,
    great_circle_km,
    assign_ids,
    write_tables,
)

# The city, the antimeridian, the pole and the city's antipode.
PLACES = [(41.85, -87.70), (0.0, 180.0), (89.999, 0.0), (-41.85, 92.30)]


def sample_nearby_point(rng, centre, stddev):
    latitude, longitude = (rng.gauss(degrees, stddev) for degrees in centre)
    if centre[0] > 89:
        longitude = rng.uniform(-180, 180)
    return latitude, (longitude + 180) % 360 - 180


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = random.Random(2)
    points = [sample_nearby_point(rng, PLACES[0], 0.0015) for _ in range(500)]
    points += [
        sample_nearby_point(rng, centre, 0.003)
        for centre in PLACES[1:]
        for _ in range(60)
    ]
    # Two dense clusters almost exactly one search radius apart force several levels of grid subdivision.
    points += [
        sample_nearby_point(rng, (41.9 + offset, -87.7), 1e-7)
        for offset in (0, 0.2 / KM_PER_DEGREE)
        for _ in range(80)
    ]
    incidents = [
        {
            "id": str(incident_id),
            "iucr": "0110",
            "occurred_on": date(1969, 12, 28) + timedelta(rng.choice([0, 1, 7, 8, 16])),
            "latitude": latitude,
            "longitude": longitude,
        }
        for incident_id, (latitude, longitude) in enumerate(points)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), incidents=incidents)


def test_near_repeat_counts_in_dense_clusters(spark, crowded_dir):
    assert_matches_sql(
        near_repeat_counts(spark, crowded_dir), crowded_dir, NEAR_REPEAT_COUNTS
    )


def test_near_repeat_series_in_dense_clusters(spark, crowded_dir):
    assert_matches_sql(
        near_repeat_series(spark, crowded_dir), crowded_dir, NEAR_REPEAT_SERIES
    )


def test_near_repeat_significance_in_dense_clusters(spark, crowded_dir):
    assert_matches_sql(
        near_repeat_significance(spark, crowded_dir),
        crowded_dir,
        NEAR_REPEAT_SIGNIFICANCE,
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (near_repeat_series, NEAR_REPEAT_SERIES),
        (near_repeat_counts, NEAR_REPEAT_COUNTS),
    ],
    ids=["series", "counts"],
)
def test_results_match_sql_with_split_tiles_and_dense_regions(
    spark, crowded_dir, job, sql
):
    with (
        mock.patch("blotter.operators.tiles.BLOCK_ROWS", 90),
        mock.patch("blotter.operators.neighbours.CROWD_ROWS", 50),
    ):
        assert_matches_sql(job(spark, crowded_dir), crowded_dir, sql)


def test_scratch_rows_per_incident_are_bounded_for_dense_data(spark, tmp_path):
    rng = random.Random(3)
    row_counts = []
    original_write = ScratchSpace.table
    points = [sample_nearby_point(rng, PLACES[0], 0.002) for _ in range(2000)]
    incidents = assign_ids(
        {
            "iucr": "0110",
            "occurred_on": date(2020, 1, rng.randint(1, 31)),
            "latitude": y,
            "longitude": x,
        }
        for y, x in points
    )

    def write_and_count(scratch, df):
        written_df = original_write(scratch, df)
        row_counts.append(written_df.count())
        return written_df

    data_dir = write_tables(tmp_path, incidents=incidents)
    with mock.patch.object(ScratchSpace, "table", write_and_count):
        assert_matches_sql(
            near_repeat_significance(spark, data_dir),
            data_dir,
            NEAR_REPEAT_SIGNIFICANCE,
        )
    assert sum(row_counts) < 4 * len(points)


def test_dense_cluster_is_counted_without_materializing_pairs(spark):
    events_df = spark.range(200_000).selectExpr(
        "id",
        "'0110' AS kind",
        "CAST(id % 2 AS INT) AS day",
        "41.86 + id / 1e10 AS latitude",
        "-87.71D AS longitude",
    )
    with ScratchSpace(spark) as scratch:
        search = NeighbourSearch(events_df.selectExpr("*", "1 AS weight"), 0.2, scratch)
        num_rows, num_pairs = (
            search.neighbours(search.events, 1, 7)
            .selectExpr("count(*)", "sum(n)")
            .first()
        )
    assert num_pairs == 100_000**2
    assert num_rows <= 200_000


def test_events_join_bounding_boxes_once_per_level(spark):
    # The first event's search boundary passes between the other two, so their bounding box is subdivided once.
    event_specs = [(1, 1, 0.05), (2, 0, 0.24), (3, 0, 0.26)]
    rows = [
        (event_id, "0110", day, 41.85 + km / KM_PER_DEGREE, -87.7, 1)
        for event_id, day, km in event_specs
    ]
    events_df = table_from_rows(
        spark,
        rows,
        "id int, kind string, day int, latitude double, longitude double, weight int",
    )
    with ScratchSpace(spark) as scratch, mock.patch(
        "blotter.operators.neighbours.lookup_join", wraps=lookup_join
    ) as join_spy:
        search = NeighbourSearch(events_df, 0.2, scratch)
        assert_same_rows(
            search.neighbours(search.events, 1, 7).select("id", "n"), [(1, 1)]
        )
    assert sum("id" in call.args[0].columns for call in join_spy.call_args_list) == 2


@pytest.fixture
def points_and_centres():
    rng = random.Random(6)
    points = [
        (i, *sample_nearby_point(rng, rng.choice(PLACES), 0.05)) for i in range(300)
    ]
    centres = [
        (100 - i, *sample_nearby_point(rng, rng.choice(PLACES[:3]), 0.05))
        for i in range(40)
    ]
    return points, [*centres, (1, *centres[0][1:])]


def make_point_and_centre_dfs(spark, points, centres):
    return (
        table_from_rows(spark, points, "id bigint, latitude double, longitude double"),
        table_from_rows(
            spark,
            centres,
            "centre_id bigint, centre_latitude double, centre_longitude double",
        ),
    )


@pytest.mark.parametrize("max_inline", [0, 64])
def test_nearest_centre(spark, points_and_centres, max_inline):
    points, centres = points_and_centres
    expected = [
        (*p, *min(centres, key=lambda c: (great_circle_km(p[1:], c[1:]), c[0])))
        for p in points
    ]
    invalid_points = [(-1, None, -87.7), (-2, float("nan"), -87.7)]
    result_df = with_nearest_centre(
        *make_point_and_centre_dfs(spark, points + invalid_points, centres), max_inline
    )
    assert_same_rows(
        result_df, expected + [(*point, None, None, None) for point in invalid_points]
    )


@pytest.mark.parametrize("far_stations", [0, 63])
@pytest.mark.parametrize("longitudes", [(-87.75, -87.25), (-87.25, -87.75)])
def test_distance_ties_resolve_to_lowest_id_regardless_of_station_count(
    spark, tmp_path, far_stations, longitudes
):
    locations = [(41.8, longitude) for longitude in longitudes] + [
        (10.0, float(i)) for i in range(far_stations)
    ]
    stations = [
        {"station_id": n, "latitude": y, "longitude": x}
        for n, (y, x) in enumerate(locations, start=1)
    ]
    incidents = assign_ids(
        {"latitude": 41.7 + step / 1000, "longitude": -87.5} for step in range(200)
    )
    data_dir = write_tables(tmp_path, incidents=incidents, stations=stations)
    assert {row.station_id for row in nearest_station(spark, data_dir).collect()} == {1}
    assert_same_rows(
        relocate_stations(spark, data_dir, 1).filter("n > 0").select("station_id", "n"),
        [(1, 200)],
    )


def test_join_centres_within(spark, points_and_centres):
    points, centres = points_and_centres
    pairs = [
        (*point, *centre, great_circle_km(point[1:], centre[1:]))
        for point in points
        for centre in centres
    ]
    assert_same_rows(
        join_centres_within(*make_point_and_centre_dfs(spark, points, centres), 5.0),
        [pair for pair in pairs if pair[-1] < 5],
    )
