"""Verify that all join strategies match a plain join and that shuffle joins distribute hot keys."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, repeat, spark_partition_id

from blotter.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    JOIN_TYPES,
    fits_broadcast,
    hot_key_join,
    lookup_join,
    salted_join,
)
from blotter.plans.enrichment import salted_code_join
from blotter.session import scoped_settings
from blotter.sources.tables import table_from_rows, write_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    code,
    get_physical_plan,
    write_tables,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: one third duplicate rows with a hot key, and one third null keys."""
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN CAST(id % 50 AS STRING) END AS key"
    )
    return spark.range(0, 2400, numPartitions=8).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS id"
    )


@pytest.fixture
def lookup(spark):
    rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("unused", 4),
        *((str(key), key) for key in range(25)),
    ]
    return table_from_rows(spark, rows, "key string, detail int")


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_all_strategies_match_plain_join(facts, lookup, how):
    expected = facts.join(lookup, "key", how).collect()
    assert_same_rows(lookup_join(facts, lookup, ["key"], how), expected)
    assert_same_rows(hot_key_join(facts, lookup, ["key"], how), expected)
    for salts in (1, 10, 97):
        assert_same_rows(
            salted_join(facts, lookup, ["key"], how, spread_by="id", salts=salts).drop(
                "salt"
            ),
            expected,
        )


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_null_safe_join_matches_null_keys(spark, facts, lookup, limit):
    with scoped_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        joined = lookup_join(facts, lookup, ["key"], null_safe=True)
    assert_same_rows(
        joined,
        facts.join(lookup, facts.key.eqNullSafe(lookup.key)).select(
            facts.key, "id", "detail"
        ),
    )


@pytest.mark.parametrize("how", ["right", "full"])
def test_salted_join_rejects_join_types_that_emit_replicated_rows(facts, lookup, how):
    with pytest.raises(ValueError):
        salted_join(facts, lookup, ["key"], how, spread_by="id")


def test_lookup_join_shuffles_evenly_above_broadcast_limit(facts, lookup, as_if_large):
    joined = lookup_join(facts, lookup, ["key"], "left")
    assert "Broadcast" not in get_physical_plan(joined)
    partition_sizes = Counter(
        partition for (partition,) in joined.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_hot_key_join_redistributes_single_partition_input(spark, lookup, as_if_large):
    facts = spark.range(0, 2400, numPartitions=1).selectExpr(
        "'hot' AS key", "map(id, id) AS unhashable", "id"
    )
    joined = hot_key_join(facts, lookup, ["key"])
    partition_sizes = Counter(
        partition for (partition,) in joined.select(spark_partition_id()).collect()
    )
    assert (
        partition_sizes.total() == 4800
        and max(partition_sizes.values()) < partition_sizes.total() / 2
    )


def test_fits_broadcast_uses_uncompressed_size(spark, tmp_path):
    table = write_table(
        spark.range(100).select(repeat(lit("x"), 10_000).alias("text")),
        str(tmp_path / "t"),
    )
    for limit, expected in (("900000", False), ("1100000", True)):
        with scoped_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
            assert fits_broadcast(table) == expected


@pytest.mark.parametrize(
    "how, join", [("inner", "INNER"), ("left", "LEFT"), ("left_anti", "ANTI")]
)
def test_salted_code_join_matches_sql_join(spark, data_dir, how, join):
    joined = salted_code_join(spark, data_dir, how).drop("salt")
    columns = (
        "id, iucr"
        if how == "left_anti"
        else "id, iucr, secondary_description, is_index"
    )
    assert_matches_sql(
        joined,
        data_dir,
        f"SELECT {columns} FROM incidents {join} JOIN offence_codes ON code = iucr",
    )


def test_salts_are_uniform_and_independent_of_row_order(spark, tmp_path):
    incidents = [{"id": str(number), "iucr": "0110"} for number in range(1000)]
    forward, backward = (
        salted_code_join(
            spark,
            write_tables(tmp_path / name, incidents=rows, offence_codes=[code("0110")]),
        )
        for name, rows in (("forward", incidents), ("backward", incidents[::-1]))
    )
    assert forward.columns == [
        "id",
        "iucr",
        "salt",
        "secondary_description",
        "is_index",
    ]
    assert_same_rows(forward, backward)
    salt_counts = dict(forward.groupBy("salt").count().collect())
    assert sorted(salt_counts) == list(range(10)) and all(
        50 <= count <= 150 for count in salt_counts.values()
    )
    assert "SortMergeJoin" in get_physical_plan(forward)
