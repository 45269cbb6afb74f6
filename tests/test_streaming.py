"""Tests that streaming output tables are correct after each micro-batch and after a mid-batch failure."""

import os
import time
from datetime import date
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from blotter.plans.loading import validate_incident_lines
from blotter.sources.tables import table_from_rows
from blotter.streaming import feed, feed_sql, incidents, incidents_sql
from blotter.streaming.inputs import (
    SourceChangedError,
    read_line_stream,
    read_parquet_stream,
)
from blotter.streaming.loading import (
    append_records,
    parse_and_deduplicate_lines,
    read_stream_load,
    stream_load_incidents,
)
from blotter.streaming.outputs import apply_batches, upsert_aggregates
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_csv_line,
    parquet_writes,
    get_shuffle_sizes,
    stop_at_commit,
    write_tables,
)


@pytest.mark.parametrize(
    "job, sql",
    [
        (incidents.stream_radial_density, incidents_sql.STREAM_RADIAL_DENSITY),
        (incidents.stream_district_centroids, incidents_sql.STREAM_DISTRICT_CENTROIDS),
        (incidents.stream_block_bursts, incidents_sql.STREAM_BLOCK_BURSTS),
        (feed.stream_missing_codes, feed_sql.STREAM_MISSING_CODES),
        (feed.stream_sliding_district_counts, feed_sql.STREAM_SLIDING_DISTRICT_COUNTS),
        (feed.stream_upsert_incidents, feed_sql.STREAM_UPSERT_INCIDENTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_output_is_exactly_once_with_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, job, sql
):
    for after_commit in (False, True):
        with stop_at_commit("batch-1", after_commit), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), awkward_dir, sql)


def write_batch_and_read_stream(spark, input_dir, rows, schema):
    batch_df = table_from_rows(spark, rows, schema)
    batch_df.write.mode("append").parquet(str(input_dir))
    return read_parquet_stream(spark, str(input_dir), batch_df.schema)


def test_late_report_merges_two_sessions(spark, tmp_path):
    table = incidents.get_block_session_table(spark, f"{tmp_path}/runs")

    def ingest_and_get_sessions(*days):
        reports = [(str(day), "MAIN ST", date(2020, 1, day)) for day in days]
        stream_df = write_batch_and_read_stream(
            spark,
            tmp_path / "inbox",
            reports,
            "id string, block string, occurred_on date",
        )
        apply_batches(
            incidents.get_first_block_reports(stream_df), table, incidents.extend_runs
        ).awaitTermination()
        return sorted(
            (session.first_day.day, session.last_day.day, session.n)
            for session in table.read().collect()
        )

    assert ingest_and_get_sessions(2, 3, 4, 18, 19, 20, 28) == [
        (2, 4, 3),
        (18, 20, 3),
        (28, 28, 1),
    ]
    assert ingest_and_get_sessions(11, 3) == [(2, 20, 7), (28, 28, 1)]
    assert ingest_and_get_sessions(1, 5) == [(1, 20, 9), (28, 28, 1)]


def test_session_merge_shuffles_new_days_and_stored_sessions_once(spark, tmp_path):
    table = incidents.get_block_session_table(spark, str(tmp_path))
    num_blocks = 5000
    with parquet_writes() as written_dfs:
        for day in (1, 15, 8):
            reports_df = spark.range(num_blocks).selectExpr(
                "string(id) AS block", f"make_date(2020, 1, {day}) AS occurred_on"
            )
            incidents.extend_runs(table, reports_df, f"day-{day}")
    assert sorted(num_rows for _, num_rows in get_shuffle_sizes(written_dfs[-1])) == [
        num_blocks,
        2 * num_blocks,
    ]
    assert_same_rows(
        table.read(),
        [
            (str(block), date(2020, 1, 1), date(2020, 1, 15), 3)
            for block in range(num_blocks)
        ],
    )


def test_bursts_ignore_nulls_and_duplicates_in_multi_bucket_table(
    spark, tmp_path, as_if_large
):
    blocks = [None, "", *["BUSY"] * 200, *map(str, range(801))]
    days = [
        None,
        *(date(2020, month, day) for month in range(1, 13) for day in (1, 8, 15, 23)),
    ]
    reports = [
        {
            "id": str(n),
            "block": blocks[n // 20 % len(blocks)],
            "occurred_on": days[n % len(days)],
        }
        for n in range(20_000)
    ]
    data_dir = write_tables(tmp_path, incidents=reports + reports[::5])
    assert_matches_sql(
        incidents.stream_block_bursts(spark, data_dir),
        data_dir,
        incidents_sql.STREAM_BLOCK_BURSTS,
    )


def test_running_query_updates_table_after_each_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    schema = "district string, latitude double, longitude double"
    table = incidents.get_centroid_table(spark, f"{tmp_path}/centroids")
    original_conf = spark.conf.getAll
    stream_df = write_batch_and_read_stream(
        spark, input_dir, [("007", 40.0, -80.0), (None, None, 1.0)], schema
    )
    query = upsert_aggregates(
        incidents.compute_district_centroids(stream_df),
        table,
        every="100 milliseconds",
        large_state=True,
    )
    try:
        assert spark.conf.getAll == original_conf
        query.processAllAvailable()
        assert_same_rows(
            table.read(), [("007", 1, 1, 40.0, -80.0), (None, 1, 0, None, None)]
        )
        write_batch_and_read_stream(spark, input_dir, [(None, 42.0, -88.0)], schema)
        query.processAllAvailable()
        assert_same_rows(
            table.read(), [("007", 1, 1, 40.0, -80.0), (None, 2, 1, 42.0, -88.0)]
        )
    finally:
        query.stop()


def test_streaming_load_deduplicates_across_batches_and_quarantines_invalid_lines(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/load"
    input_dir.mkdir()
    for lines in (
        [make_csv_line(id="1"), "cut,short"],
        [make_csv_line(id='"1"'), make_csv_line(id="2"), "cut,short", ""],
    ):
        (input_dir / uuid4().hex).write_text("\n".join(lines) + "\n")
        append_records(
            parse_and_deduplicate_lines(read_line_stream(spark, str(input_dir))),
            output_dir,
        ).awaitTermination()
    load = read_stream_load(spark, output_dir)
    assert sorted(row.id for row in load.table().collect()) == ["1", "2"]
    quarantine_df = load.quarantine().select("line_text", "reason")
    assert_same_rows(
        quarantine_df,
        [("cut,short", "bad_shape"), ("cut,short", "bad_shape"), ("", "blank")],
    )


def test_stream_reads_late_file_with_old_modification_time(spark, tmp_path):
    csv_dir = tmp_path / "lines"
    parquet_dir = tmp_path / "rows"
    csv_dir.mkdir()
    table = incidents.get_centroid_table(spark, f"{tmp_path}/centroids")
    for name, age_days in (("fresh", 0), ("old", 365)):
        existing_files = set(parquet_dir.glob("*"))
        (csv_dir / name).write_text(make_csv_line(id=name))
        stream_df = write_batch_and_read_stream(
            spark,
            parquet_dir,
            [(name, 1.0, 1.0)],
            "district string, latitude double, longitude double",
        )
        for file in {csv_dir / name, *parquet_dir.glob("*")} - existing_files:
            os.utime(file, (0, time.time() - age_days * 86_400))
        append_records(
            parse_and_deduplicate_lines(read_line_stream(spark, str(csv_dir))),
            f"{tmp_path}/load",
        ).awaitTermination()
        upsert_aggregates(
            incidents.compute_district_centroids(stream_df), table
        ).awaitTermination()
    assert_same_rows(
        read_stream_load(spark, f"{tmp_path}/load").table().select("id"),
        [("fresh",), ("old",)],
    )
    assert_same_rows(table.read().select("district"), [("fresh",), ("old",)])


def test_stream_keeps_duplicates_in_quarantine_and_rejects_changed_source(
    spark, tmp_path
):
    raw_lines = ["cut,short", "", make_csv_line(id="1"), make_csv_line(ward="x")] * 20
    lines = [
        {"line_id": line_id, "export_id": 1, "line_text": text}
        for line_id, text in enumerate(raw_lines)
    ]
    data_dir = write_tables(tmp_path / "first", incident_lines=lines[1:])
    output_dir = f"{tmp_path}/live"
    assert stream_load_incidents(spark, data_dir, output_dir).count() == 1
    validate_incident_lines(spark, data_dir, f"{tmp_path}/batch")
    quarantine_dfs = read_stream_load(
        spark, output_dir
    ).quarantine(), spark.read.parquet(f"{tmp_path}/batch")
    assert_same_rows(
        *(df.select("line_text", "reason", "bad_fields") for df in quarantine_dfs)
    )
    with pytest.raises(SourceChangedError):
        stream_load_incidents(
            spark, write_tables(tmp_path / "grown", incident_lines=lines), output_dir
        )
