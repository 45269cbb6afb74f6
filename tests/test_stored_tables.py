"""Tests that writes to mutable tables are atomic and idempotent."""

from unittest import mock

import pytest
from pyspark.sql.functions import lit, nullif

from blotter.plans.code_audit import repair_code_table
from blotter.plans.code_audit_sql import REPAIR_CODE_TABLE
from blotter.plans.density_refresh import RingCountStore
from blotter.plans.density_refresh_sql import INCREMENTAL_DENSITY_REFRESH
from blotter.plans.feed import incident_table, merge_deliveries, upsert_incidents
from blotter.plans.feed_sql import UPSERT_INCIDENTS
from blotter.plans.populations import filter_unmatched
from blotter.sources import storage
from blotter.sources.commits import CommitLog, ConcurrentWriteError
from blotter.sources.keyed_table import DELETED_COLUMN, KeyedTable
from blotter.sources.tables import read_table, read_tables, table_from_rows
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    parquet_writes,
    get_shuffle_sizes,
    stop_at_commit,
    write_tables,
)


def test_upserts_deletions_and_compaction(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    assert table.read().isEmpty()
    table.replace(
        table_from_rows(
            spark,
            [("kept", 0), ("changed", 0), ("gone", 0), ("back", 0), (None, 0)],
            schema,
        )
    )
    for changes in (
        [("changed", 1, False), ("gone", 0, True), ("back", 0, True), (None, 1, False)],
        [("changed", None, False), ("back", 2, False), ("new", 2, False)],
    ):
        table.upsert(
            table_from_rows(spark, changes, f"{schema}, {DELETED_COLUMN} boolean"),
            "edit.1",
        )
    expected = [("kept", 0), ("changed", None), ("back", 2), ("new", 2), (None, 1)]
    assert_same_rows(table.read(), expected)

    table.compact(min_changes=3)
    assert table.obsolete_folders() == []
    table.compact()
    assert len(table.obsolete_folders()) == 3
    assert_same_rows(table.read(), expected)


def make_range_df(spark, start, stop, value):
    return spark.range(start, stop).selectExpr("id", f"{value} AS value")


def test_small_upsert_reads_and_compacts_only_affected_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    table.replace(make_range_df(spark, 0, 400_000, 0))
    files_before = set(table.read().inputFiles())
    table.upsert(make_range_df(spark, 7, 8, 1), "one row")
    matched_df = table.read_matching(spark.range(7, 8))
    assert_same_rows(matched_df, [(7, 1)])
    assert spark.read.parquet(*matched_df.inputFiles()).count() < 25_000

    table.compact()
    files_after = set(table.read().inputFiles())
    assert (
        len(files_before) == 20
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )
    assert table.last_label() == "one row"
    assert_same_rows(table.read().groupBy("value").count(), [(0, 399_999), (1, 1)])


def test_table_is_rebucketed_on_growth_and_compacted_as_changes_accumulate(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    file_counts = []
    for value, stop in enumerate([10, 2_000_000, 100_000]):
        table.upsert(make_range_df(spark, 0, stop, value).coalesce(1), f"batch-{value}")
        table.compact(min_changes=50)
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [1, 44, 88]
    with mock.patch("blotter.sources.keyed_table._NEGLIGIBLE_ROWS", 0):
        table.upsert(make_range_df(spark, 1_000_000, 2_000_000, 3), "half")
        table.compact(min_changes=50)
    assert len(table.read().inputFiles()) == 44
    assert_same_rows(
        table.read().groupBy("value").count(),
        [(1, 900_000), (2, 100_000), (3, 1_000_000)],
    )


def test_full_compaction_shuffles_each_row_once(spark, tmp_path, as_if_large):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    table.replace(make_range_df(spark, 0, 5000, 0))
    table.upsert(
        make_range_df(spark, 0, 3000, 1).withColumn("id", nullif("id", lit(0))),
        "changed",
    )
    table.upsert(
        make_range_df(spark, 2000, 4000, 2).withColumn(DELETED_COLUMN, lit(True)),
        "removed",
    )
    with parquet_writes() as written_dfs:
        table.compact()
    assert [num_rows for _, num_rows in get_shuffle_sizes(written_dfs[0])] == [10_000]
    assert_same_rows(
        table.read(),
        [(n, 0) for n in (0, *range(4000, 5000))]
        + [(n or None, 1) for n in range(2000)],
    )


def test_commit_cost_is_independent_of_log_length(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    call_counts = []
    with mock.patch.object(
        storage, "exists", wraps=storage.exists
    ) as exists_spy, mock.patch.object(storage, "list_names"):
        for i in range(100):
            exists_spy.reset_mock()
            log.commit(log.new_folder(), f"step-{i}")
            call_counts.append(exists_spy.call_count)
        assert len(set(call_counts[1:])) == 1 and not storage.list_names.called
        assert (
            CommitLog(spark, str(tmp_path)).last().label == "step-99"
            and exists_spy.call_count < 30
        )


def test_concurrent_writers_cannot_commit_same_version(spark, tmp_path):
    fast_writer = CommitLog(spark, str(tmp_path))
    slow_writer = CommitLog(spark, str(tmp_path))
    slow_writer_dir = slow_writer.new_folder()
    fast_writer.commit(fast_writer.new_folder(), "fast")

    def publish_without_exists_check(spark, staging_path, target_path):
        filesystem, path = storage.get_hadoop_filesystem(spark, target_path)
        filesystem.rename(storage.get_hadoop_filesystem(spark, staging_path)[1], path)

    with mock.patch.object(
        storage, "publish", publish_without_exists_check
    ), pytest.raises(ConcurrentWriteError):
        slow_writer.commit(slow_writer_dir, "slow")
    assert [commit.label for commit in slow_writer.commits()] == ["fast"]


def test_interrupted_merge_leaves_table_unchanged(spark, awkward_dir, tmp_path):
    incidents_df, updates_df = read_tables(
        spark, awkward_dir, "incidents", "incident_updates"
    )
    with stop_at_commit("feed"), pytest.raises(Stopped):
        upsert_incidents(spark, awkward_dir, str(tmp_path))
    table = incident_table(spark, str(tmp_path))
    assert_same_rows(table.read().drop("delivery_id"), incidents_df.distinct())

    merge_deliveries(
        table, updates_df.filter("delivery_id > 100"), "the later half first"
    )
    for _ in range(2):
        assert_matches_sql(
            upsert_incidents(spark, awkward_dir, str(tmp_path)),
            awkward_dir,
            UPSERT_INCIDENTS,
        )


@pytest.mark.parametrize("copies", [0, 2000])
def test_stored_incidents_are_shuffled_once_after_deduplicating_hot_keys(
    spark, tmp_path, copies
):
    data_dir = write_tables(
        tmp_path,
        incidents=[{"id": str(n)} for n in range(5000)] + [{"id": "7"}] * copies,
    )
    with parquet_writes() as written_dfs:
        assert upsert_incidents(spark, data_dir).count() == 5000
    assert sum(num_rows for _, num_rows in get_shuffle_sizes(written_dfs[0])) < 5010


def test_merge_deduplicates_rare_and_hot_keys_and_accepts_null_id(
    spark, tmp_path, as_if_large
):
    rare_incidents = [{"id": str(n), "ward": n} for n in range(40)]
    data_dir = write_tables(
        tmp_path,
        incidents=rare_incidents * 2
        + [{"id": None, "ward": 1}, {"id": "", "latitude": float("nan")}] * 50,
        incident_updates=[{"delivery_id": 1, "id": "3"}] * 2,
    )
    assert_matches_sql(upsert_incidents(spark, data_dir), data_dir, UPSERT_INCIDENTS)


def test_repair_code_table_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        repaired_df = repair_code_table(spark, awkward_dir, str(tmp_path))
    assert len(CommitLog(spark, str(tmp_path)).commits()) == 2
    assert_matches_sql(repaired_df, awkward_dir, REPAIR_CODE_TABLE)
    assert (
        filter_unmatched(read_table(spark, awkward_dir, "incidents"), repaired_df)
        .filter("iucr IS NOT NULL")
        .isEmpty()
    )


def test_ring_counts_match_full_recompute_after_failure_and_replay(
    spark, awkward_dir, tmp_path
):
    incidents_df, updates_df, codes_df = read_tables(
        spark, awkward_dir, "incidents", "incident_updates", "offence_codes"
    )
    february_df = updates_df.filter("month(received_at) = 2")
    march_df = updates_df.filter("month(received_at) = 3")
    store = RingCountStore(spark, str(tmp_path), codes_df)
    store.create(incidents_df)
    with stop_at_commit("contributions-1"), pytest.raises(Stopped):
        store.apply(march_df, "march")

    store = RingCountStore(spark, str(tmp_path), codes_df)
    store.contributions.compact()
    store.apply(february_df, "february")
    assert_matches_sql(store.density(), awkward_dir, INCREMENTAL_DENSITY_REFRESH)
    store.create(incidents_df)
    store.apply(march_df, "march")
    assert_matches_sql(store.density(), awkward_dir, INCREMENTAL_DENSITY_REFRESH)
