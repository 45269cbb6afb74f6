"""End-to-end report and CLI tests. The report uses nine incidents so results can be verified by hand."""

import math

import pytest

from blotter.cli import main
from blotter.plans.populations_sql import INDEX_OFFENCES
from blotter.plans.report import run_report
from blotter.sources.loads import INCIDENT_LOAD
from blotter.streaming.loading import read_stream_load
from tests.support import assert_matches_sql, make_csv_line, read_output_lines

CODES = """\
110,HOMICIDE,FIRST DEGREE,I
820,THEFT,"SMALL, UNDER LIMIT",I
486,BATTERY,SIMPLE,N
31A,ROBBERY,ARMED,I
"""

# Synthetic test data. A degree of latitude is 111.153 km, so the first two incidents are 0.556 km from the
# centroid of the five geocoded incidents, and the third is 2.223 km from it.
FIELDS = ("id", "iucr", "primary_type", "description", "latitude", "longitude")
INCIDENTS = [
    ("1", "0820", "THEFT", '"SMALL, UNDER LIMIT"', "41.855", "-87.65"),
    ("2", "0820", "THEFT", '"SMALL, UNDER LIMIT"', "41.845", "-87.65"),
    ("3", "0110", "HOMICIDE", "FIRST DEGREE", "41.87", "-87.65"),
    ("4", "0486", "BATTERY", "SIMPLE", "41.82", "-87.65"),
    ("5", "9999", "OTHER", "UNLISTED A", "41.86", "-87.65"),
    ("6", "0820", "THEFT", '"SMALL, UNDER LIMIT"', "", "-87.10"),
    ("7", "820", "THEFT", "UNPADDED", "", ""),
    ("8", "", "OTHER", "NO CODE", "", ""),
    ("9", "9999", "OTHER", "UNLISTED B", "", ""),
]


@pytest.fixture
def prefix(tmp_path):
    lines = [make_csv_line(**dict(zip(FIELDS, incident))) for incident in INCIDENTS]
    (tmp_path / "data" / "crimes").mkdir(parents=True)
    (tmp_path / "data" / "iucr.csv").write_text(CODES)
    (tmp_path / "data" / "crimes" / "a.csv").write_text(
        "\n".join(lines[:4]) + "\ncut,short\n"
    )
    (tmp_path / "data" / "crimes" / "b.csv").write_bytes(
        "\r\n".join(lines[4:]).encode()
    )
    return tmp_path


def test_report_writes_expected_output(spark, prefix):
    run_report(spark, f"file://{prefix}/", str(prefix / "out"))
    lines = read_output_lines(prefix / "out" / "text")
    centroid_index = lines.index("# Centroid")
    assert lines[:centroid_index] == [
        *("# Incidents", "9"),
        *(
            "# Incidents per offence code",
            "null = 1",
            "0110 = 1",
            "0486 = 1",
            "820 = 1",
            "9999 = 2",
            "0820 = 3",
        ),
        *("# Offence codes", "4"),
        *("# Index codes", "3"),
        *(
            "# The index codes",
            "0110,HOMICIDE,FIRST DEGREE",
            "031A,ROBBERY,ARMED",
            '0820,THEFT,"SMALL, UNDER LIMIT"',
        ),
        *("# Incidents joined to a code", "5"),
        *("# Incidents per unknown code", "null = 1", "820 = 1", "9999 = 2"),
        "# Proposed additions to the code table",
        *(
            ",OTHER,NO CODE",
            "820,THEFT,UNPADDED",
            "9999,OTHER,UNLISTED A",
            "9999,OTHER,UNLISTED B",
        ),
    ]
    centroid_text, map_url, _, *ring_lines = lines[centroid_index + 1 :]
    assert [float(degrees) for degrees in centroid_text.split(", ")] == pytest.approx(
        [41.85, -87.65]
    )
    assert map_url == "https://maps.example/search/" + centroid_text.replace(" ", "")
    assert ring_lines == [f"(0,{2 / math.pi})", f"(2,{1 / (5 * math.pi)})"]
    (bad_record,) = (
        INCIDENT_LOAD.read(spark, str(prefix / "out" / "incidents"))
        .quarantine()
        .collect()
    )
    assert (bad_record.line_text, bad_record.reason) == (
        "cut,short",
        "bad_shape",
    ) and bad_record.source_file.endswith("/a.csv")


@pytest.mark.parametrize("missing", ["", " ", None])
def test_report_requires_prefix(spark, missing):
    with pytest.raises(ValueError, match="prefix"):
        run_report(spark, missing)
    with pytest.raises(SystemExit) as exc_info:
        main(["report"] if missing is None else ["report", missing])
    assert exc_info.value.code == 2


def test_cli_report(spark, prefix, capsys):
    main(["report", str(prefix), "--output", str(prefix / "out")])
    assert read_output_lines(prefix / "out" / "text")[:2] == ["# Incidents", "9"]
    with pytest.raises(SystemExit) as exc_info:
        main(["report", str(prefix), "--strict"])
    assert exc_info.value.code == 1 and "cut,short" in capsys.readouterr().err


def test_cli_load(spark, prefix, capsys):
    main(["load-incidents", str(prefix / "data" / "crimes"), str(prefix / "table")])
    assert "Loaded 9 lines and quarantined 1" in capsys.readouterr().out


def test_cli_compaction(spark, awkward_dir, tmp_path):
    main(["compact", f"{awkward_dir}/stations.parquet", f"{tmp_path}/stations"])
    (file,) = tmp_path.glob("stations/*.parquet")
    assert_matches_sql(spark.read.parquet(str(file)), awkward_dir, "FROM stations")


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "radial_density " in capsys.readouterr().out
    main(
        [
            "run",
            "code_frequencies",
            awkward_dir,
            "--output",
            f"{tmp_path}/text",
            "--result",
            f"{tmp_path}/rows",
        ]
    )
    assert (
        len(read_output_lines(tmp_path / "text"))
        == spark.read.parquet(f"{tmp_path}/rows").count()
        > 0
    )


def test_cli_job_parameters(spark, awkward_dir, tmp_path):
    bands = 'bands=[["everywhere", 0, 2000000000]]'
    main(
        [
            "run",
            "distance_band_density",
            awkward_dir,
            "--set",
            bands,
            "--set=centre=0,0",
            f"--result={tmp_path}/rows",
        ]
    )
    counts_df = spark.read.parquet(f"{tmp_path}/rows").select("n")
    assert_matches_sql(
        counts_df, awkward_dir, f"SELECT count(*) AS n FROM {INDEX_OFFENCES}"
    )
    for setting in ("radius=1", "centre=here"):
        with pytest.raises(SystemExit, match="It takes: bands, centre|Cannot read"):
            main(["run", "distance_band_density", awkward_dir, "--set", setting])


def test_cli_watch_resumes_from_checkpoint(spark, prefix):
    for _ in range(2):
        main(["watch", str(prefix / "data" / "crimes"), str(prefix / "live")])
    assert read_stream_load(spark, str(prefix / "live")).table().count() == 9
