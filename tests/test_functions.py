"""Tests for the column functions and the helpers that run inside Spark tasks."""

import csv
import io
import math
from datetime import date
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from blotter.functions.delimited import quote_field, split_fields
from blotter.functions.geo import (
    Point,
    chord_km,
    distance_km,
    local_position,
    ring_index,
)
from blotter.functions.parsing import (
    pad_code,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_hour,
    parse_integer,
)
from blotter.functions.planar import convex_hull, geometric_median
from blotter.functions.text import words
from blotter.session import scoped_settings
from blotter.sources.tables import table_from_rows
from tests.support import KM_PER_DEGREE, great_circle_km


def evaluate_column_function(spark, function, values, data_type="string"):
    df = table_from_rows(spark, zip(values), f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


def parse_csv_reference(line):
    """Parse a CSV line character by character, returning None if the quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character * (state == "quoted")
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare"
    return None if state == "quoted" else fields


def test_split_fields_on_every_short_line(spark):
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in product('a," ', repeat=length)
    ]
    assert evaluate_column_function(spark, split_fields, lines) == {
        line: parse_csv_reference(line) for line in lines
    }


def test_split_fields_on_very_long_lines(spark):
    lines = ['"' + 'a""' * 200_000 + '"', "," * 200_000, '"' + "b" * 500_000]
    assert evaluate_column_function(spark, split_fields, lines) == dict(
        zip(lines, [['a"' * 200_000], [""] * 200_001, None])
    )


def test_split_fields_with_custom_delimiter_and_quote(spark):
    actual = evaluate_column_function(
        spark, lambda line: split_fields(line, "|", "^"), ['a,b|^c|^^d^|"']
    )
    assert list(actual.values()) == [["a,b", "c|^d", '"']]
    with pytest.raises(ValueError):
        split_fields("line", delimiter="||")


def test_quoted_fields_are_parsed_by_csv_reader(spark):
    texts = ["plain", " padded ", "a,b", 'say "x"', "two\r\nlines", "😀"]
    quoted = evaluate_column_function(spark, quote_field, texts)
    assert next(csv.reader(io.StringIO(",".join(map(quoted.get, texts))))) == [
        t.replace("\r\n", "  ") for t in texts
    ]
    assert (quoted[" padded "], quoted["two\r\nlines"]) == (" padded ", "two  lines")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "parser, expected",
    [
        (
            parse_flag,
            {
                "true": True,
                "tomato": True,
                "TRUE": False,
                " true": False,
                "false": False,
                None: None,
            },
        ),
        (
            parse_integer,
            {
                "+7": 7,
                "-007": -7,
                "2147483647": 2**31 - 1,
                "2147483648": None,
                " 1": None,
                "1.0": None,
            },
        ),
        (
            parse_decimal,
            {
                " 1e2 ": 100.0,
                "-.5": -0.5,
                "5.": 5.0,
                "NaN": None,
                "1e999": None,
                "1f": None,
                ".": None,
            },
        ),
        (
            parse_date,
            {
                "03/18/2015 07:44:00 PM": date(2015, 3, 18),
                "02/29/2016 12:00:00 AM": date(2016, 2, 29),
                "02/29/2015 07:44:00 PM": None,
                "13/01/2015 07:44:00 PM": None,
                "03/18/2015 07:44:00 pm": None,
                "03/18/2015 07:44:00 PM\n": None,
                "03/18/2015": None,
            },
        ),
        (
            parse_hour,
            {
                "01/01/2020 12:30:00 AM": 0,
                "01/01/2020 12:30:00 PM": 12,
                "03/11/2018 02:30:00 AM": 2,
                "noon": None,
            },
        ),
        (
            pad_code,
            {
                "110": "0110",
                "31A": "031A",
                "1 2": "0102",
                "12345": "12345",
                "": "0000",
                "é": "000é",
            },
        ),
    ],
)
def test_parsers(spark, ansi, parser, expected):
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_column_function(spark, parser, expected) == expected


def test_words_are_lowercased_individually(spark):
    text = "Owner's re-checked CAFÉ, ΟΔΟΣ İX ½ 门口_x"
    expected = [
        "owner",
        "s",
        "re",
        "checked",
        "café",
        "οδος",
        "İX".lower(),
        "½",
        "门口",
        "x",
    ]
    assert evaluate_column_function(spark, words, [text, "", None]) == {
        text: expected,
        "": [],
        None: None,
    }


def test_distances(spark):
    along_equator = distance_km(Point(0, 0), Point(0, "value"))
    distances = evaluate_column_function(
        spark, lambda _: along_equator, [0.0, 1.0, 180.0, None], "double"
    )
    assert distances.pop(None) is None
    assert distances == pytest.approx(
        {0.0: 0.0, 1.0: KM_PER_DEGREE, 180.0: 20007.569}, rel=1e-7
    )
    assert math.isnan(
        spark.range(1).select(distance_km(Point(0, 0), Point(math.nan, 0))).first()[0]
    )


def test_distances_for_antipodal_polar_and_antimeridian_points(spark):
    points = [
        (41.85, -87.7),
        (-41.85, 92.3),
        (89.999, 10.0),
        (89.999, -170.0),
        (0.0, 179.999),
        (0.0, -179.999),
    ]
    schema = "a double, b double, c double, d double"
    pairs = table_from_rows(
        spark, [(*start, *end) for start, end in product(points, points)], schema
    )
    endpoints = Point("a", "b"), Point("c", "d")
    for row in pairs.select(
        "*",
        distance_km(*endpoints),
        *(array(*local_position(end)) for end in endpoints),
    ).collect():
        assert row[4] == pytest.approx(
            great_circle_km(row[:2], row[2:4]), rel=1e-7, abs=1e-9
        )
        assert math.dist(row[5], row[6]) == pytest.approx(chord_km(row[4]), abs=1e-9)


def test_ring_index_includes_lower_bound_only(spark):
    assert evaluate_column_function(
        spark, ring_index, [0.0, 0.999, 1.0, 2.7], "double"
    ) == {0.0: 0, 0.999: 0, 1.0: 1, 2.7: 2}


small_points = st.lists(
    st.tuples(st.integers(-6, 6), st.integers(-6, 6)), min_size=1, max_size=25
)


@given(small_points, small_points)
def test_merged_hulls_equal_hull_of_all_points(left, right):
    merged = convex_hull(
        np.array(convex_hull(np.array(left)) + convex_hull(np.array(right)))
    )
    assert merged == convex_hull(np.array(right + left))


@given(small_points)
def test_geometric_median_returns_tight_lower_bound(points):
    points = np.array(points, dtype=float)
    centre, lower_bound = geometric_median(points, np.ones(len(points)), 1e-6)
    centre_cost, *point_costs = (
        np.hypot(*(points - position).T).mean() for position in (centre, *points)
    )
    assert lower_bound - 1e-12 <= min(centre_cost, *point_costs)
    assert centre_cost <= lower_bound * (1 + 2e-6) + 1e-12
