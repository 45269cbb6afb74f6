"""Tests for loader output, quarantining, failure handling and recovery."""

import gzip
from datetime import date
from unittest import mock

import pytest

from blotter.plans.deliveries import DeliveryLoader, strict_file_load
from blotter.plans.deliveries_sql import RESUMABLE_FILE_LOAD, STRICT_FILE_LOAD
from blotter.plans.exports import export_incidents_csv
from blotter.plans.intake import (
    SOURCES,
    ReconciliationError,
    reconcile_incident_sources,
)
from blotter.plans.intake_sql import RECONCILE_INCIDENT_SOURCES
from blotter.plans.loading import load_codes, load_incidents, validate_incident_lines
from blotter.plans.report import full_incident_report
from blotter.session import scoped_settings
from blotter.sources import storage
from blotter.sources.commits import ConcurrentWriteError
from blotter.sources.loads import InvalidLineError, load_code_csv, load_incident_csv
from blotter.sources.records import parse_incident_lines
from blotter.sources.tables import read_table, table_from_rows
from blotter.sources.text_files import read_lines
from blotter.workspace import ScratchSpace, get_checkpoint_dir
from tests.awkward import MALFORMED_FIELDS, MALFORMED_LINES, VALID_FIELDS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_csv_line,
    query,
    write_tables,
)


def test_parser_assigns_expected_rejection_reasons(spark):
    expected = [
        ("", "blank", None),
        *((make_csv_line(**fields), None, None) for fields in VALID_FIELDS),
        *(
            (make_csv_line(**fields), "bad_value", ",".join(fields))
            for fields in MALFORMED_FIELDS
        ),
        *((line, "bad_shape", None) for line in MALFORMED_LINES),
    ]
    lines = table_from_rows(spark, [row[:1] for row in expected], "line_text string")
    assert_same_rows(
        parse_incident_lines(lines).select("line_text", "reason", "bad_fields"),
        expected,
    )


def test_loads_gzipped_csv_with_bom_and_crlf(spark, tmp_path):
    line = make_csv_line(
        id="1",
        occurred_on="03/18/2015 07:44:00 PM",
        iucr="820 ",
        arrest="t",
        domestic="Y",
        ward="+4",
    )
    (tmp_path / "export.csv.gz").write_bytes(gzip.compress(f"﻿{line}\r\n".encode()))
    (row,) = (
        load_incident_csv(
            spark, f"{tmp_path}/export.csv.gz", f"{tmp_path}/table", strict=True
        )
        .table()
        .collect()
    )
    values = {name: value for name, value in row.asDict().items() if value is not None}
    assert values == dict(
        id="1",
        occurred_on=date(2015, 3, 18),
        iucr="820 ",
        arrest=True,
        domestic=False,
        ward=4,
    )


@pytest.mark.parametrize(
    "loader, good, bad",
    [
        (load_incident_csv, make_csv_line(id="1"), make_csv_line(id="2", ward="N/A")),
        (load_code_csv, ",,,", "820,THEFT"),
    ],
)
def test_invalid_line_fails_strict_load_and_is_quarantined_by_lenient_load(
    spark, tmp_path, loader, good, bad
):
    source = tmp_path / "source.csv"
    source.write_text(f"{good}\n{bad}\n{good}\n")
    with pytest.raises(InvalidLineError, match=bad):
        loader(spark, str(source), f"{tmp_path}/strict", strict=True)
    assert not list((tmp_path / "strict").glob("outcome=*"))
    result = loader(spark, str(source), f"{tmp_path}/lenient")
    assert result.table().count() == 2
    assert [row.line_text for row in result.quarantine().collect()] == [bad]


def test_incident_csv_export_round_trips(spark, sample_dir, tmp_path):
    export_incidents_csv(spark, sample_dir, f"{tmp_path}/csv")
    loaded = load_incident_csv(
        spark, f"{tmp_path}/csv", f"{tmp_path}/table", strict=True
    ).table()
    coords_sql = ", ".join(
        f"CASE WHEN isfinite({axis}) THEN {axis} END AS {axis}"
        for axis in ("latitude", "longitude")
    )
    description_sql = "nullif(description, '') AS description"
    assert_matches_sql(
        loaded,
        sample_dir,
        f"SELECT * REPLACE ({coords_sql}, {description_sql}) FROM incidents",
    )


def test_invalid_lines_are_quarantined_unchanged(spark, awkward_dir, tmp_path):
    invalid_lines = validate_incident_lines(
        spark, awkward_dir, f"{tmp_path}/quarantine"
    )
    expected = invalid_lines.join(
        read_table(spark, awkward_dir, "incident_lines"), ["line_id", "export_id"]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), expected)


def test_strict_file_load_accepts_or_quarantines_entire_files(
    spark, awkward_dir, tmp_path
):
    strict_file_load(spark, awkward_dir, str(tmp_path))
    is_accepted = (
        f"file_id IN (SELECT file_id FROM ({STRICT_FILE_LOAD}) WHERE accepted)"
    )
    loaded = spark.read.parquet(f"{tmp_path}/incidents")
    assert_matches_sql(
        loaded, awkward_dir, f"FROM ({RESUMABLE_FILE_LOAD}) WHERE {is_accepted}"
    )
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "file_id", "file_text"
    )
    assert_matches_sql(
        quarantined,
        awkward_dir,
        f"SELECT file_id, file_text FROM incident_files WHERE NOT {is_accepted}",
    )


def test_deliveries_load_exactly_once_across_interruptions_and_reruns(
    spark, awkward_dir, tmp_path
):
    files = read_table(spark, awkward_dir, "incident_files")
    loader = DeliveryLoader(spark, str(tmp_path))
    loader.run(files.filter("file_id < 8"))
    committed_lines = loader.read().lines.collect()
    loader.stage(files)
    assert_same_rows(loader.read().lines, committed_lines)

    for _ in range(2):
        DeliveryLoader(spark, str(tmp_path)).run(files)
    assert len(loader.log.commits()) == 2
    assert_same_rows(loader.loaded_files(), files.select("file_id"))
    assert_matches_sql(
        loader.read().table(with_origin=True), awkward_dir, RESUMABLE_FILE_LOAD
    )
    ((n_invalid,),) = query(
        awkward_dir, f"SELECT sum(n_invalid) FROM ({STRICT_FILE_LOAD})"
    )
    assert loader.read().quarantine().count() == n_invalid


def test_only_one_concurrent_load_commits(spark, awkward_dir, tmp_path):
    files = read_table(spark, awkward_dir, "incident_files")
    slow_loader = DeliveryLoader(spark, str(tmp_path))
    fast_loader = DeliveryLoader(spark, str(tmp_path))
    staged = slow_loader.stage(files)
    fast_loader.run(files)
    with pytest.raises(ConcurrentWriteError):
        slow_loader.log.commit(staged, "load")
    assert_same_rows(slow_loader.loaded_files(), files.select("file_id"))


def test_lines_are_not_lost_or_duplicated_at_split_boundaries(spark, tmp_path):
    lines = ["é" * (number % 5) + "\r." * (number % 3 == 0) for number in range(200)]
    text = "".join(
        line + ("\r\n" if number % 2 else "\n") for number, line in enumerate(lines)
    )
    (tmp_path / "lines.txt").write_bytes(text.encode())
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "11"}):
        assert_same_rows(
            read_lines(spark, str(tmp_path)).select("line_text"), list(zip(lines))
        )


def test_export_preserves_leading_bom(spark, tmp_path):
    ids = ["\ufeff1", "\ufeff\ufeff2", "3"]
    exported = export_incidents_csv(
        spark,
        write_tables(tmp_path, incidents=[{"id": incident_id} for incident_id in ids]),
    )
    assert_same_rows(
        exported, [(make_csv_line(id=incident_id),) for incident_id in ids]
    )


@pytest.mark.parametrize("job", [load_incidents, load_codes, full_incident_report])
def test_load_leaves_no_staging_directory(spark, awkward_dir, tmp_path, job):
    entries_before = storage.list_names(spark, get_checkpoint_dir(spark))
    assert not job(spark, awkward_dir, f"{tmp_path}/loaded").isEmpty()
    assert storage.list_names(spark, get_checkpoint_dir(spark)) == entries_before


def test_reconciliation_assigns_expected_outcome_to_every_record(spark, tmp_path):
    updated_on = date(2020, 1, 2)
    updated_on_text = "01/02/2020 01:00:00 AM"
    export_lines = [
        make_csv_line(id="a", updated_on=updated_on_text),
        make_csv_line(id="b", iucr="old"),
        "cut,short",
        make_csv_line(iucr="0110"),
    ]
    file_text = f"{make_csv_line(id='b', iucr='first')}\r\n{make_csv_line(id='b', iucr='second')}\r\n"
    data_dir = write_tables(
        tmp_path / "tables",
        incidents=[{"id": "a", "updated_on": updated_on}] * 2,
        incident_lines=[
            {"line_id": n, "export_id": 9, "line_text": text}
            for n, text in enumerate(export_lines)
        ],
        incident_files=[{"file_id": 5, "file_text": file_text}],
        incident_updates=[
            {"delivery_id": 1, "id": "a"},
            *[{"delivery_id": 2, "id": "c"}] * 2,
        ],
    )
    summary = reconcile_incident_sources(spark, data_dir, f"{tmp_path}/intake")
    outcomes = {
        "stored": {"repeat": 2},
        "export": {"kept": 1, "superseded": 1, "invalid": 1, "no_id": 1},
        "files": {"kept": 1, "superseded": 1},
        "feed": {"kept": 1, "repeat": 1, "superseded": 1},
    }
    assert_same_rows(
        summary,
        [
            (source, *count)
            for source, counts in outcomes.items()
            for count in counts.items()
        ],
    )
    incidents, quarantine = (
        spark.read.parquet(f"{tmp_path}/intake/{name}")
        for name in ("incidents", "quarantine")
    )
    expected_incidents = [
        ("a", None, "export"),
        ("b", "second", "files"),
        ("c", None, "feed"),
    ]
    assert_same_rows(incidents.select("id", "iucr", "source"), expected_incidents)
    assert_same_rows(
        quarantine.select("export_id", "line_id", "line_text"),
        [(9, n, export_lines[n]) for n in (2, 3)],
    )


def test_reconciliation_materializes_only_parsed_lines_and_totals(spark, tmp_path):
    lines = [
        {"line_id": n, "export_id": 1, "line_text": make_csv_line(id=str(n))}
        for n in range(20)
    ]
    data_dir = write_tables(
        tmp_path, incidents=[{"id": str(n)} for n in range(100)], incident_lines=lines
    )
    row_counts, materialize = [], ScratchSpace.table

    def materialize_and_count(scratch, df):
        table = materialize(scratch, df)
        row_counts.append(table.count())
        return table

    with mock.patch.object(ScratchSpace, "table", materialize_and_count):
        summary = reconcile_incident_sources(spark, data_dir)
    assert_same_rows(
        summary,
        [("stored", "kept", 80), ("stored", "repeat", 20), ("export", "kept", 20)],
    )
    assert sum(row_counts) <= len(lines) + len(SOURCES)


def test_reconciliation_counts_hot_key_duplicates_in_every_source(
    spark, tmp_path, as_if_large
):
    edge_case = {"id": "", "latitude": float("nan"), "longitude": 0.0}
    revisions = [
        {"delivery_id": n, "id": "hot", "ward": n % 7 or None} for n in range(50)
    ]
    data_dir = write_tables(
        tmp_path,
        incidents=[{"id": "hot"}, edge_case] * 3,
        incident_lines=[
            {"line_id": n, "line_text": make_csv_line(id="hot", ward="1" * (n % 2))}
            for n in range(5)
        ],
        incident_files=[
            {"file_id": n, "file_text": make_csv_line(id="hot", ward="2" * n)}
            for n in range(3)
        ],
        incident_updates=[
            *revisions,
            *revisions,
            {**edge_case, "delivery_id": 99, "longitude": -0.0},
        ],
    )
    assert_matches_sql(
        reconcile_incident_sources(spark, data_dir),
        data_dir,
        RECONCILE_INCIDENT_SOURCES,
    )


def test_reconciliation_fails_on_stored_row_with_null_id(spark, tmp_path):
    with pytest.raises(ReconciliationError):
        reconcile_incident_sources(
            spark, write_tables(tmp_path, incidents=[{"id": "a"}, {"id": None}])
        )
