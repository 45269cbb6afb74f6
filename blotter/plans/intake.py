"""End-to-end ingestion: merge all four sources into one current table and reconcile every record received."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    sha2,
    stack,
    struct,
    unhex,
    when,
)

from blotter.operators.joins import lookup_join
from blotter.plans.deliveries import parse_deliveries
from blotter.schemas import INCIDENTS
from blotter.sources.records import is_valid, parse_incident_lines, serialise_record
from blotter.sources.tables import read_tables, table_from_rows, write_table
from blotter.sources.text_files import ensure_min_parallelism
from blotter.workspace import ScratchSpace, new_folder

# In ascending priority: for versions with the same date, the source listed later takes precedence.
SOURCES = ("stored", "export", "files", "feed")


class ReconciliationError(RuntimeError):
    """Raised when the written table's row counts per source differ from the reported ``kept`` counts."""


def reconcile_incident_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate the stored table, exports, drop folder and feed, and return record counts by source and outcome.

    For each id, the record with the latest ``updated_on`` is ``kept``; ties go to the higher-priority source, then the
    later record. Exact duplicates of it count as ``repeat`` and the rest as ``superseded``. Kept records are written to
    ``incidents`` with their source. Rejected lines (``invalid`` or ``no_id``) go to ``quarantine`` with their lineage.

    Each line is parsed once, and every step pre-aggregates an id's records map-side.
    """
    output_dir = output_dir or new_folder(spark, "intake")
    stored, lines, files, feed = read_tables(
        spark,
        data_dir,
        "incidents",
        "incident_lines",
        "incident_files",
        "incident_updates",
    )
    with ScratchSpace(spark) as scratch:
        exports = parse_incident_lines(ensure_min_parallelism(lines))
        deliveries = parse_deliveries(files)
        parsed = _stack(
            _add_source_and_version("export", exports, "line_id"),
            _add_source_and_version("files", deliveries, "file_id", "line_no"),
        )
        rejection_outcome = when(~is_valid(), "invalid").when(isnull("id"), "no_id")
        rejected_text = when(isnotnull(rejection_outcome), col("line_text"))
        parsed = scratch.table(
            parsed.withColumns(
                {"outcome": rejection_outcome, "line_text": rejected_text}
            )
        )
        lineage_cols = ["source", "export_id", "line_id", "file_id", "line_no"]
        rejected = parsed.filter(isnotnull("outcome")).select(
            *lineage_cols, "outcome", "reason", "bad_fields", "line_text"
        )
        quarantine = write_table(rejected, f"{output_dir}/quarantine")

        records = _stack(
            _add_source_and_version("stored", stored),
            parsed.filter(isnull("outcome")),
            _add_source_and_version("feed", feed, "delivery_id"),
        )
        latest = records.groupBy("id").agg(
            max_by(struct(*INCIDENTS.names, "source"), "version").alias("kept")
        )
        table = write_table(latest.select("kept.*"), f"{output_dir}/incidents")
        outcomes = _count_outcomes(records, scratch).union(
            quarantine.select("source", "outcome", lit(1))
        )
        report_rows = (
            outcomes.groupBy("source", "outcome")
            .agg(F.sum("n").alias("n"))
            .filter("n > 0")
            .collect()
        )

    expected_counts = {
        source: n for source, outcome, n in report_rows if outcome == "kept"
    }
    if (
        written_counts := dict(table.groupBy("source").count().collect())
    ) != expected_counts:
        raise ReconciliationError(
            f"{output_dir}/incidents holds {written_counts}, but {expected_counts} were kept."
        )
    return table_from_rows(
        spark, report_rows, "source string, outcome string, n bigint"
    )


def _add_source_and_version(
    source: str, records: DataFrame, *position_cols: str
) -> DataFrame:
    """Add a ``source`` column and a ``version`` struct that orders records with the same id."""
    source_position = array(*position_cols).cast("array<bigint>").alias("place")
    version = struct(
        "updated_on", lit(SOURCES.index(source)).alias("rank"), source_position
    )
    return records.withColumns({"source": lit(source), "version": version})


def _stack(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _count_outcomes(records: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(source, outcome, n)`` rows, computed from record hashes independently of the written table."""
    totals = scratch.table(_count_source_totals(records))
    stack_args = [
        column
        for source in SOURCES
        for column in (lit(source), F.sum(source), F.sum(f"same_{source}"))
    ]
    received_counts = totals.select(
        stack(lit(len(SOURCES)), *stack_args).alias("source", "n", "n_same")
    )
    source_counts = lookup_join(
        received_counts, totals.select("source", "n_kept"), ["source"], "left"
    ).fillna(0)
    unpivot_expr = "stack(3, 'kept', n_kept, 'repeat', n_same - n_kept, 'superseded', n - n_same) AS (outcome, n)"
    return source_counts.selectExpr("source", unpivot_expr)


def _count_source_totals(records: DataFrame) -> DataFrame:
    """Group ids by their kept record's ``source``, counting the ids (``n_kept``) and each source's records for them.

    For example, ``feed`` counts all feed records and ``same_feed`` those identical to the kept record. Duplicates are
    counted first and the latest version is selected together with its counts, so only totals are stored and joined.
    """
    digest = unhex(sha2(serialise_record(), 256)).alias("digest")
    # Avoid count_if, which would add one flag column per source to every row being sorted.
    count_exprs = [
        count(when(col("source") == source, True)).alias(source) for source in SOURCES
    ]
    # Stored or feed rows with a null id are excluded from the counts, so the reconciliation check detects them.
    variants = (
        records.filter(isnotnull("id"))
        .groupBy("id", digest)
        .agg(F.max("version").alias("version"), *count_exprs)
    )
    latest = max_by(struct("version.rank", *SOURCES), "version").alias("kept")
    counts_by_id = variants.groupBy("id").agg(
        latest, *(F.sum(source).alias(source) for source in SOURCES)
    )
    return counts_by_id.groupBy(
        get(lit(list(SOURCES)), "kept.rank").alias("source")
    ).agg(
        count("*").alias("n_kept"),
        *(F.sum(source).alias(source) for source in SOURCES),
        *(F.sum(f"kept.{source}").alias(f"same_{source}") for source in SOURCES),
    )
