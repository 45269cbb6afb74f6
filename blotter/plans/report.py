"""End-to-end report pipeline: load the raw CSV files, then compute the profile, join audit, centroid and density."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    try_divide,
    when,
)

from blotter.functions.delimited import join_fields, quote_field
from blotter.functions.geo import ROW_POINT, Point, is_located
from blotter.functions.text import (
    format_count_line,
    format_density_line,
    map_url,
    point_label,
)
from blotter.operators.grouping import total
from blotter.plans.code_audit import (
    WORDING,
    build_code_candidates,
    compute_join_coverage,
)
from blotter.plans.density import compute_index_density
from blotter.plans.loading import restore_code_file, restore_exports
from blotter.plans.populations import filter_unmatched
from blotter.sources.loads import load_code_csv, load_incident_csv
from blotter.sources.tables import read_tables, table_from_rows, write_table
from blotter.sources.text_files import write_lines
from blotter.workspace import ScratchSpace, checkpoint, new_folder

# Input paths, relative to the path prefix.
CODE_FILE = "data/iucr.csv"
INCIDENT_FOLDER = "data/crimes"

_CODE_COLUMNS = ("code", "primary_description", "secondary_description")
_REPORT_COLUMNS = (
    "section",
    *_CODE_COLUMNS,
    "ring_km",
    "n",
    "latitude",
    "longitude",
    "density_per_km2",
)


class _Section(NamedTuple):
    name: str
    heading: str
    form: str


_SECTIONS = (
    _Section("incidents", "Incidents", "count"),
    _Section("per_code", "Incidents per offence code", "code count"),
    _Section("codes", "Offence codes", "count"),
    _Section("index_codes", "Index codes", "count"),
    _Section("index_list", "The index codes", "code row"),
    _Section("joined", "Incidents joined to a code", "count"),
    _Section("missing", "Incidents per unknown code", "code count"),
    _Section("candidates", "Proposed additions to the code table", "code row"),
    _Section("centroid", "Centroid", "point"),
    _Section("density", "Index offences per square kilometre, by 1 km ring", "ring"),
)


def run_report(
    spark: SparkSession,
    prefix: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load ``data/iucr.csv`` and ``data/crimes/`` under the prefix, run every analysis and return the report.

    Writes the loaded ``incidents`` and ``codes`` with their quarantined records, the report table ``entries``,
    and the human-readable report ``text`` to the output directory.
    """
    if not prefix or not prefix.strip():
        raise ValueError(
            f"Give the path prefix under which {CODE_FILE} and {INCIDENT_FOLDER}/ lie."
        )
    prefix = prefix.removesuffix("/")
    output_dir = output_dir or new_folder(spark, "report")
    codes = load_code_csv(
        spark, f"{prefix}/{CODE_FILE}", f"{output_dir}/codes", strict
    ).table()
    incidents = load_incident_csv(
        spark, f"{prefix}/{INCIDENT_FOLDER}", f"{output_dir}/incidents", strict
    ).table()
    entries = write_table(
        build_report_entries(incidents, codes), f"{output_dir}/entries"
    )
    write_lines(format_report_lines(entries), "line", f"{output_dir}/text")
    return entries


def build_report_entries(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one row per report entry, labelled by ``section``; columns that a section does not use are null."""
    spark = incidents.sparkSession
    coordinate_sums = [
        F.sum(when(is_located(), col(axis))).alias(axis) for axis in ROW_POINT
    ]
    aggregates = [
        count("*").alias("n"),
        count_if(is_located()).alias("n_located"),
        *coordinate_sums,
    ]
    summary = checkpoint(incidents.groupBy(*WORDING).agg(*aggregates))
    unmatched = checkpoint(filter_unmatched(summary, codes))
    code_counts, unmatched_counts = (
        df.groupBy("iucr").agg(F.sum("n").alias("n")) for df in (summary, unmatched)
    )
    means = [try_divide(F.sum(axis), F.sum("n_located")) for axis in ROW_POINT]
    *centre, n_located, n_incidents = summary.agg(
        *means, total("n_located"), total("n")
    ).first()
    sections = {
        "incidents": table_from_rows(spark, [(n_incidents,)], "n bigint"),
        "per_code": code_counts.withColumnRenamed("iucr", "code"),
        "index_list": codes.filter("is_index"),
        "joined": compute_join_coverage(code_counts, codes).select(
            col("n_joined").alias("n")
        ),
        "missing": unmatched_counts.withColumnRenamed("iucr", "code"),
        "candidates": build_code_candidates(unmatched),
        "centroid": table_from_rows(
            spark, [(*centre, n_located)], "latitude double, longitude double, n bigint"
        ),
        "density": compute_index_density(incidents, codes, Point(*centre)),
    }
    code_totals = codes.agg(
        count("*").alias("codes"), count_if("is_index").alias("index_codes")
    )
    code_totals = code_totals.unpivot([], None, "section", "n")
    parts = [
        code_totals,
        *(df.withColumn("section", lit(name)) for name, df in sections.items()),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    ).select(*_REPORT_COLUMNS)


def format_report_lines(entries: DataFrame) -> DataFrame:
    """Format the report as sorted ``line`` rows: each section's heading, then its entries by ascending count or ring."""
    sections = table_from_rows(
        entries.sparkSession,
        [(position, *section) for position, section in enumerate(_SECTIONS)],
        "position int, section string, heading string, form string",
    )
    body = entries.join(sections, "section").select(
        "position",
        coalesce("ring_km", "n", lit(0)).alias("rank"),
        "code",
        _format_entry().alias("line"),
    )
    headings = sections.select(
        "position", lit(-1).alias("rank"), concat(lit("# "), "heading").alias("line")
    )
    return body.unionByName(headings, allowMissingColumns=True).orderBy(
        "position", "rank", "code", "line"
    )


def _format_entry() -> Column:
    entry_format = col("form")
    return (
        when(entry_format == "count", col("n").cast("string"))
        .when(entry_format == "code count", format_count_line("code"))
        .when(entry_format == "code row", join_fields(*map(quote_field, _CODE_COLUMNS)))
        .when(entry_format == "ring", format_density_line())
        .when(isnull("latitude"), "no located incidents")
        .otherwise(concat_ws("\n", point_label(), map_url()))
    )


def full_incident_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived exports and code file to a scratch directory, and run the full report on them."""
    incident_lines, code_lines = read_tables(
        spark, data_dir, "incident_lines", "code_lines"
    )
    with ScratchSpace(spark) as scratch:
        prefix = scratch.new_path()
        restore_code_file(code_lines, f"{prefix}/{CODE_FILE}")
        restore_exports(incident_lines, f"{prefix}/{INCIDENT_FOLDER}")
        return run_report(spark, prefix, output_dir)
