"""Test helpers for building small tables, querying them with DuckDB and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.operators.joins import BROADCAST_LIMIT_SETTING
from blotter.schemas import INCIDENTS
from blotter.sources.commits import CommitLog
from blotter.sources.tables import TABLE_SCHEMAS

FILES_PER_TABLE = 3
KM_PER_DEGREE = 6368.607 * math.pi / 180

# Exercise the large-table code paths on small tables by disabling broadcast joins and shuffle partition coalescing.
LARGE_TABLE_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table to the folder as Parquet part files. Omitted tables are empty and omitted columns are null."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(max(1, min(FILES_PER_TABLE, len(rows)))):
            table = pa.Table.from_pylist(
                rows[part::FILES_PER_TABLE], to_arrow_schema(schema)
            )
            pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return str(folder)


def code(
    code: str, is_index: bool = True, primary: str = "GROUP", secondary: str = "WORDING"
) -> dict:
    return {
        "code": code,
        "primary_description": primary,
        "secondary_description": secondary,
        "is_index": is_index,
    }


def assign_ids(incidents) -> list[dict]:
    return [{"id": str(index), **incident} for index, incident in enumerate(incidents)]


def make_csv_line(**fields: str) -> str:
    """Build an incident CSV line from raw field values, leaving the other fields empty."""
    return ",".join(fields.get(name, "") for name in INCIDENTS.names)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each table registered as a view."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df, expected.fetchall())


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-8, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]


def get_physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_sizes(df: DataFrame) -> list[tuple[int, int]]:
    """Execute the DataFrame and return the number of columns and rows written by each shuffle."""
    df.collect()
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffles.append(
                (
                    node.output().size(),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return shuffles


@contextmanager
def parquet_writes():
    """Capture the DataFrames that are written as Parquet inside the block."""
    written = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        written.append(writer._df)
        original_parquet(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield written


def great_circle_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute great-circle distance from the chord between unit vectors, independently of the haversine under test."""
    vectors = [
        (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )
        for latitude, longitude in (map(math.radians, point) for point in (a, b))
    ]
    return 2 * 6368.607 * math.asin(min(1.0, math.dist(*vectors) / 2))


def find_connected_components(edges: list[tuple]) -> set[frozenset]:
    """Find the connected components of an undirected graph using breadth-first search."""
    neighbours: dict = {}
    for a, b in edges:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    components, unvisited = set(), set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        components.add(frozenset(component))
        unvisited -= component
    return components


def read_output_lines(folder: Path) -> list[str]:
    """Read the lines of all part files in the folder, in filename order."""
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text("utf-8").split("\n")[:-1]
    ]


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_commit(label: str, after: bool = False):
    """Simulate a writer crash just before, or just after, the commit with this label."""
    original_commit = CommitLog.commit

    def commit_with_crash(log: CommitLog, folder: str, name: str, state=None) -> None:
        if name != label or after:
            original_commit(log, folder, name, state)
        if name == label:
            raise Stopped(label)

    with mock.patch.object(CommitLog, "commit", commit_with_crash):
        yield
