"""Tests for ordering, grouping, set, custom and graph operators across multiple partitions."""

import math
import operator
import random
from collections import Counter, defaultdict
from unittest import mock
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count_distinct, desc, inline, spark_partition_id

from blotter.operators.components import connected_components
from blotter.operators.custom import (
    Aggregator,
    aggregate_by_key,
    map_partitions,
    as_batch_step,
)
from blotter.operators.grouping import cogroup
from blotter.operators.ordering import (
    exact_percentiles,
    number_rows,
    top_rows,
    top_rows_per_group,
)
from blotter.operators.sets import intersect_rows, subtract_rows
from blotter.operators.sketches import estimate_frequent_values, estimate_quantiles
from blotter.sources.tables import table_from_rows, write_table
from tests.support import assert_same_rows, find_connected_components, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_number_rows_splits_duplicate_sort_keys_across_partitions(spark):
    df = spark.range(0, 6000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 3000, nullif(id, 1)) AS value"
    )
    rows = (
        number_rows(df, ["value"])
        .select("row_no", "value", spark_partition_id())
        .collect()
    )
    assert [row.row_no for row in rows] == list(range(1, 6001))
    assert [row.value for row in rows] == [
        None,
        *sorted([3000] * 3000 + list(range(3, 6000, 2))),
    ]
    assert max(Counter(row[2] for row in rows).values()) < 1500


@pytest.mark.parametrize("bin_width", [0.01, 1e9])
def test_exact_percentiles(spark, bin_width):
    rng = random.Random(0)
    groups = {
        "hot": [rng.random() for _ in range(3001)],
        None: [2.0] * 10 + [5.0] * 10,
        "one": [-1.5],
    }
    groups["hundred"] = [float(value) for value in range(100)]
    df = table_from_rows(
        spark,
        [(k, v) for k, values in groups.items() for v in values],
        "key string, value double",
    )
    percentiles = {"low": 1, "middle": 50, "high": 99, "top": 100}
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(df, ["key"], "value", percentiles, bin_width), expected
    )


def test_top_rows_per_group_applies_limit_before_shuffle(spark):
    result = top_rows_per_group(
        spark.range(1000).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    assert_same_rows(result, [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(result)


def test_cogroup_preserves_nulls_and_returns_empty_lists_for_missing_keys(spark):
    left = table_from_rows(
        spark, [(1, "a"), (1, None), (1, "a"), (None, "n")], "key int, value string"
    )
    right = table_from_rows(spark, [(3, "c"), (None, None)], "key int, value string")
    expected = [(1, [None, "a", "a"], []), (3, [], ["c"]), (None, ["n"], [None])]
    assert_same_rows(
        cogroup({"left": left, "right": right}, ["key"], "value"), expected
    )


def test_set_operations_treat_null_and_nan_as_values(spark):
    left = table_from_rows(
        spark, zip([1.0] * 7 + [2.0, 2.0, None, math.nan]), "value double"
    )
    right = table_from_rows(spark, zip([2.0, None, math.nan, 9.0]), "value double")
    assert_same_rows(intersect_rows(left, right), [(2.0,), (None,), (math.nan,)])
    for chunk_size in (1, 3, 7, 100):
        assert_same_rows(subtract_rows(left, right, chunk_size), [(1.0,)] * 7)


def test_setup_runs_once_per_partition(spark):
    def tag_batch(token, batch):
        return pa.record_batch({"token": [token] * len(batch)})

    tagged = map_partitions(
        spark.range(0, 90_000, numPartitions=3),
        lambda: uuid4().hex,
        tag_batch,
        "token string",
    )
    assert [n for _, n in tagged.groupBy("token").count().collect()] == [30_000] * 3


@pytest.mark.parametrize("max_open_keys", [1, 100])
def test_custom_aggregator_matches_builtin_aggregate(spark, max_open_keys):
    def add_value(acc, row):
        acc.add(row["id"] % 1000)
        return acc

    df = spark.range(0, 45_000, numPartitions=3).selectExpr(
        "id", "nullif(id % 4, 0) AS a", "id < 100 AS b"
    )
    aggregator = Aggregator(
        start=set(),
        step=as_batch_step(add_value),
        merge=operator.or_,
        finish=lambda acc: {"n": len(acc)},
    )
    expected = df.groupBy("a", "b").agg(count_distinct(col("id") % 1000))
    assert_same_rows(
        aggregate_by_key(df, ["a", "b"], aggregator, "n bigint", max_open_keys),
        expected,
    )


def make_test_graphs():
    rng = random.Random(5)
    return {
        "chain": [(vertex, vertex + 1) for vertex in range(1500)],
        "star": [(0, leaf) for leaf in range(1000)],
        "random": [(rng.randrange(2000), rng.randrange(2000)) for _ in range(1200)],
        "none": [],
    }


@pytest.mark.parametrize(
    "shape, kind",
    [("chain", "bigint"), ("star", "bigint"), ("random", "string"), ("none", "string")],
)
def test_connected_components_across_many_tasks(spark, shape, kind):
    edges = table_from_rows(
        spark, make_test_graphs()[shape], "source bigint, target bigint"
    )
    labels = connected_components(
        edges.select(*(col(column).cast(kind) for column in edges.columns)), 100
    ).collect()
    components = defaultdict(list)
    for vertex, component in labels:
        components[int(component)].append(int(vertex))
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, find_connected_components(make_test_graphs()[shape]))
    )
    assert all(
        component_id in vertices for component_id, vertices in components.items()
    )


def test_partition_summaries_are_merged_in_two_levels(spark, tmp_path):
    numbers = write_table(spark.range(0, 1000, 1, 8), f"{tmp_path}/numbers")
    assert_same_rows(top_rows(numbers, [desc("id")], 2, fan_in=3), [(1, 999), (2, 998)])
    with mock.patch("blotter.operators.sketches.FAN_IN", 3):
        frequent_values = estimate_frequent_values(
            numbers.selectExpr("if(id % 4 = 0, -1, id) AS key"), 0.1, 0.001
        )
        assert_same_rows(frequent_values.select(inline("key")), [(-1, 250)])
        assert_same_rows(
            estimate_quantiles(
                numbers.selectExpr("double(id + 1)"), [0.25, 0.5], 0.001
            ),
            [(1000, [250.0, 500.0])],
        )
