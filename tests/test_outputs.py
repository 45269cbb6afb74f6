"""Tests for job outputs: reports, rewritten tables, whole files and sinks."""

from collections import Counter

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import lit

from blotter.plans.centres import incident_centroid
from blotter.plans.code_audit import unmatched_incident_audit
from blotter.plans.code_audit_sql import MISSING_CODE_CANDIDATES, MISSING_CODE_COUNTS
from blotter.plans.density import radial_density
from blotter.plans.exports import SINK_COLUMNS, rebalance_table, send_incidents
from blotter.plans.exports_sql import SEND_INCIDENTS_TO_SINK
from blotter.plans.profile import code_frequencies
from blotter.sources import layout
from blotter.sources.folder_sink import FolderSink
from blotter.sources.hadoop_files import read_key_values, write_key_values
from blotter.sources.tables import read_table, table_from_rows, write_table
from blotter.sources.whole_files import read_whole_files, write_whole_files
from tests.support import assert_matches_sql, assert_same_rows, read_output_lines


def test_density_lines_are_in_ring_order(spark, sample_dir, tmp_path, as_if_large):
    density = radial_density(spark, sample_dir, f"{tmp_path}/text")
    written_rows = [
        tuple(map(float, line.strip("()").split(",")))
        for line in read_output_lines(tmp_path / "text")
    ]
    assert written_rows == sorted(map(tuple, density.drop("n").collect()))


def test_frequency_lines_are_in_row_order(spark, sample_dir, tmp_path, as_if_large):
    frequencies = code_frequencies(spark, sample_dir, f"{tmp_path}/text").orderBy(
        "row_no"
    )
    assert read_output_lines(tmp_path / "text") == [
        row.report_line for row in frequencies.collect()
    ]


def test_centroid_is_written_as_label_and_link(spark, sample_dir, tmp_path):
    latitude, longitude, _ = incident_centroid(
        spark, sample_dir, f"{tmp_path}/text", map_prefix="geo:"
    ).first()
    assert read_output_lines(tmp_path / "text") == [
        f"{latitude}, {longitude}",
        f"geo:{latitude},{longitude}",
    ]


def test_existing_output_is_not_overwritten(spark, awkward_dir, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        radial_density(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "precious").read_text() == "keep"


def test_audit_writes_both_reports(spark, awkward_dir, tmp_path):
    unmatched_incident_audit(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/missing_code_counts"),
        awkward_dir,
        MISSING_CODE_COUNTS,
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/missing_code_candidates"),
        awkward_dir,
        MISSING_CODE_CANDIDATES,
    )


@pytest.mark.parametrize("rows_per_file", [1_000_000, 100])
def test_compaction_preserves_rows_and_limits_file_count(
    spark, data_dir, tmp_path, rows_per_file
):
    fragmented = write_table(
        read_table(spark, data_dir, "incident_updates").repartition(24),
        f"{tmp_path}/small",
    )
    compacted = layout.compact(fragmented, f"{tmp_path}/table", rows_per_file)
    assert_matches_sql(compacted.drop("file_no"), data_dir, "FROM incident_updates")
    row_counts = Counter(row.file_no for row in compacted.collect())
    assert sorted(row_counts) == list(range(1, len(row_counts) + 1))
    assert len(list(tmp_path.glob("table/*.parquet"))) <= max(
        1, -(-row_counts.total() // rows_per_file)
    )


def test_rebalancing_distributes_rows_evenly_across_files(spark, data_dir, tmp_path):
    rebalanced = rebalance_table(spark, data_dir, f"{tmp_path}/table")
    assert_matches_sql(
        rebalanced.drop("file_no"), data_dir, "SELECT id, iucr FROM incidents"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/table"), data_dir, "FROM incidents"
    )
    row_counts = Counter(row.file_no for row in rebalanced.collect())
    assert set(row_counts) <= set(range(1, 31))
    assert all(
        abs(row_counts[file_no] - row_counts.total() / 30) <= 3
        for file_no in range(1, 31)
    )


@pytest.mark.parametrize(
    "damaged", [[("a", None)], [("a", None), ("a", None)], [(None, "a"), ("b", "c")]]
)
def test_verification_detects_missing_duplicated_or_modified_rows(
    spark, tmp_path, damaged
):
    original = table_from_rows(spark, [("a", None), ("b", "c")], "x string, y string")
    corrupted = table_from_rows(spark, damaged, "x string, y string")
    with pytest.raises(layout.RewriteError):
        layout.verify_written_files(
            write_table(corrupted, f"{tmp_path}/copy"), layout.fingerprint(original)
        )


def test_key_values_support_sequence_file_and_text_formats(spark, tmp_path):
    records = table_from_rows(
        spark, [("1", "a\tb"), ("é", "")], "record_key string, record_value string"
    )
    write_key_values(records, f"{tmp_path}/sequence")
    assert {part.read_bytes()[:3] for part in tmp_path.glob("sequence/part-*")} == {
        b"SEQ"
    }

    package = "org.apache.hadoop.mapreduce.lib"
    write_key_values(records, f"{tmp_path}/text", f"{package}.output.TextOutputFormat")
    assert read_output_lines(tmp_path / "text") == ["1\ta\tb", "é\t"]
    assert_same_rows(
        read_key_values(
            spark, f"{tmp_path}/text", f"{package}.input.KeyValueTextInputFormat"
        ),
        records,
    )


@pytest.mark.parametrize(
    "schema, rows, classes",
    [
        (
            "key int, value binary",
            [(1, b"\xff\x00long"), (-2, b"")],
            (b"IntWritable", b"BytesWritable"),
        ),
        (
            "key bigint, value double",
            [(1 << 40, 0.5)],
            (b"LongWritable", b"DoubleWritable"),
        ),
        (
            "key boolean, value float",
            [(True, 0.25)],
            (b"BooleanWritable", b"FloatWritable"),
        ),
    ],
)
def test_key_values_preserve_types_and_reject_mismatched_schemas(
    spark, tmp_path, schema, rows, classes
):
    records = table_from_rows(spark, rows, schema)
    write_key_values(records.coalesce(1), f"{tmp_path}/typed")
    assert all(
        name in (tmp_path / "typed/part-r-00000").read_bytes() for name in classes
    )
    assert_same_rows(
        read_key_values(spark, f"{tmp_path}/typed", schema=schema), records
    )
    key_field, value_field = schema.split(", ")
    for mismatched_schema in (
        f"{key_field}, value string",
        f"key double, {value_field}",
    ):
        with pytest.raises(Py4JJavaError, match="ClassCastException"):
            read_key_values(
                spark, f"{tmp_path}/typed", schema=mismatched_schema
            ).collect()


def test_whole_files_round_trip_even_when_empty(spark, tmp_path):
    output_dir = tmp_path / "drop folder é"
    files = [
        ("empty", b""),
        ("a b.txt", b"\xef\xbb\xbf\r\n\xff"),
        ("deep/er/empty", b""),
        ("deep/full.gz", b"x"),
    ]
    df = table_from_rows(spark, files, "path string, content binary")
    # Write every row twice to simulate a task retry.
    write_whole_files(df.union(df), str(output_dir))
    (output_dir / "_SUCCESS").touch()
    assert all((output_dir / path).read_bytes() == content for path, content in files)
    assert_same_rows(read_whole_files(spark, str(output_dir)), files)
    with pytest.raises(FileExistsError):
        write_whole_files(df, str(output_dir))


def test_write_whole_files_rejects_path_traversal(spark, tmp_path):
    df = table_from_rows(spark, [("../outside", b"x")], "path string, content binary")
    with pytest.raises(PythonException, match="not a relative path"):
        write_whole_files(df, f"{tmp_path}/folder")
    assert not (tmp_path / "outside").exists()


def test_sink_discards_failed_writes_and_is_idempotent(spark, awkward_dir, tmp_path):
    incidents = read_table(spark, awkward_dir, "incidents")
    sink = FolderSink(
        spark, str(tmp_path), incidents.select(*SINK_COLUMNS).schema, key="id"
    )

    def fail_after_first_batch(batches):
        yield next(batches)
        raise pa.ArrowIOError("connection lost")

    with pytest.raises(PythonException, match="connection lost"):
        send_incidents(
            incidents.withColumn("id", lit("never finished")),
            lambda batches: sink(fail_after_first_batch(batches)),
        )
    assert sink.read(spark).isEmpty()
    for _ in range(2):
        send_incidents(incidents, sink)
        assert_matches_sql(sink.read(spark), awkward_dir, SEND_INCIDENTS_TO_SINK)
