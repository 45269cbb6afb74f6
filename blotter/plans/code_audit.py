"""Audit the offence code table against the incidents and repair missing codes.

Jobs that return counts pre-aggregate the incidents by code, which reduces each hot key to a single row before
the join to the code table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, trim, when
from pyspark.sql.types import BooleanType, StructType

from blotter.functions.parsing import pad_code
from blotter.functions.text import ascii_upper
from blotter.operators.grouping import most_frequent, count_by, total
from blotter.operators.joins import lookup_join
from blotter.operators.ordering import number_rows
from blotter.plans.populations import get_code_flags, get_code_weights, filter_unmatched
from blotter.schemas import OFFENCE_CODES, nullable_fields
from blotter.sources.commits import CommitLog
from blotter.sources.records import is_valid, parse_code_lines
from blotter.sources.tables import read_tables, write_table
from blotter.workspace import checkpoint, new_folder

# The incident columns that correspond to the code table's code, primary description and secondary description.
WORDING = ("iucr", "primary_type", "description")
_INCIDENT_TO_CODE_COLUMNS = dict(zip(WORDING, OFFENCE_CODES.names))
_CODE_TO_INCIDENT_COLUMNS = dict(zip(OFFENCE_CODES.names, WORDING))


def compute_join_coverage(code_counts: DataFrame, codes: DataFrame) -> DataFrame:
    """Aggregate ``(iucr, n)`` counts into one row: inner join size, and matched and unmatched incident counts."""
    n = col("n")
    return code_counts.join(get_code_weights(codes), "iucr", "left").agg(
        total(n * col("weight")).alias("n_joined"),
        total(when(isnotnull("weight"), n)).alias("n_matched"),
        total(when(isnull("weight"), n)).alias("n_unmatched"),
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the incident-to-code join and the number of matched and unmatched incidents."""
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    return compute_join_coverage(count_by(incidents, "iucr"), codes)


def missing_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per code missing from the code table, including null, and rank by ascending count."""
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    return _rank_by_count_ascending(
        filter_unmatched(count_by(incidents, "iucr"), codes)
    )


def _rank_by_count_ascending(code_counts: DataFrame) -> DataFrame:
    return number_rows(code_counts, ["n", "iucr"])


def build_code_candidates(incidents: DataFrame) -> DataFrame:
    """Build a code table row for each distinct incident code, type and description, with ``is_index`` false."""
    descriptions = incidents.select(*WORDING).distinct()
    return descriptions.withColumnsRenamed(_INCIDENT_TO_CODE_COLUMNS).withColumn(
        "is_index", lit(False)
    )


def missing_code_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candidate code table rows from the descriptions of unmatched incidents; a code may have several."""
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    return build_code_candidates(filter_unmatched(incidents.select(*WORDING), codes))


def unmatched_incident_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the unmatched incidents, and write their counts per code and candidate code table rows.

    The incidents are scanned once; both reports are built from the written extract.
    """
    output_dir = output_dir or new_folder(spark, "unmatched-audit")
    unmatched = filter_unmatched(
        *read_tables(spark, data_dir, "incidents", "offence_codes")
    )
    unmatched = write_table(unmatched, f"{output_dir}/incidents")
    _rank_by_count_ascending(count_by(unmatched, "iucr")).write.parquet(
        f"{output_dir}/missing_code_counts"
    )
    build_code_candidates(unmatched).write.parquet(
        f"{output_dir}/missing_code_candidates"
    )
    return unmatched


def first_unmatched_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest incident with an unmatched non-null code, which shows when the code table became stale."""
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    dated = incidents.select("id", "occurred_on", *WORDING).filter(
        isnotnull("occurred_on") & isnotnull("iucr")
    )
    return filter_unmatched(dated, codes).orderBy("occurred_on", "id").limit(1)


def code_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count, incident count, last use and description mismatch count for each code in the code table."""
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    observed = incidents.groupBy(*WORDING).agg(
        count("*").alias("n"), F.max("occurred_on").alias("last_used")
    )
    official = codes.withColumnsRenamed(_CODE_TO_INCIDENT_COLUMNS).select(
        *WORDING, lit(True).alias("official")
    )
    usage = (
        observed.join(official.distinct(), list(WORDING), "left")
        .groupBy("iucr")
        .agg(
            F.sum("n").alias("n_incidents"),
            F.sum(when(isnull("official"), col("n"))).alias("n_other_wording"),
            F.max("last_used").alias("last_used"),
        )
    )
    audit = (
        get_code_weights(codes)
        .join(usage, "iucr", "left")
        .fillna(0, ["n_incidents", "n_other_wording"])
    )
    return audit.withColumnsRenamed({"iucr": "code", "weight": "n_listed"})


def recover_miskeyed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish miskeyed codes from unknown ones: ``recovered`` is true if the code matches after normalisation.

    Normalisation trims spaces, converts to upper case and applies the same padding as the code table.
    """
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    unmatched = filter_unmatched(
        incidents.select("id", "iucr").filter(isnotnull("iucr")), codes
    ).distinct()
    normalised = unmatched.withColumn("tidy_code", pad_code(ascii_upper(trim("iucr"))))
    known_codes = codes.select(
        col("code").alias("tidy_code"), lit(True).alias("listed")
    ).distinct()
    return lookup_join(normalised, known_codes, ["tidy_code"], "left").select(
        "id", "iucr", "tidy_code", isnotnull("listed").alias("recovered")
    )


def code_edition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes in use whose status changes in the next edition of the code file, with incident counts.

    A code's status is ``index``, ``other`` or ``missing``; description-only changes are ignored.
    """
    incidents, codes, code_lines = read_tables(
        spark, data_dir, "incidents", "offence_codes", "code_lines"
    )
    editions = {
        "old_status": codes,
        "new_status": parse_code_lines(code_lines).filter(is_valid()),
    }
    impact = count_by(incidents, "iucr")
    for status, edition in editions.items():
        impact = (
            impact.join(get_code_flags(edition), "iucr", "left")
            .withColumn(status, _code_status())
            .drop("is_index")
        )
    return impact.filter(col("old_status") != col("new_status")).select(
        "iucr", *editions, "n"
    )


def _code_status() -> Column:
    return (
        when(isnull("is_index"), "missing")
        .when(col("is_index"), "index")
        .otherwise("other")
    )


class StoredCodeTable:
    """An append-only code table. Existing rows, including duplicates, are never rewritten."""

    SCHEMA = StructType([*OFFENCE_CODES, *nullable_fields(added=BooleanType())])

    def __init__(self, spark: SparkSession, path: str):
        self.log = CommitLog(spark, path)

    def create(self, codes: DataFrame) -> None:
        """Initialise the table with the official codes if it has no commits yet."""
        if not self.log.count():
            self._append(codes, added=False)

    def insert_missing(self, candidates: DataFrame) -> bool:
        """Insert the candidates whose code is not in the table, and return whether any rows were inserted."""
        missing = candidates.join(self.read(), "code", "left_anti")
        if missing.isEmpty():
            return False
        self._append(missing, added=True)
        return True

    def read(self) -> DataFrame:
        return self.log.spark.read.schema(self.SCHEMA).parquet(
            *(commit.folder for commit in self.log.commits())
        )

    def _append(self, codes: DataFrame, added: bool) -> None:
        folder = self.log.new_folder()
        codes.select(*OFFENCE_CODES.names, lit(added).alias("added")).write.parquet(
            folder
        )
        self.log.commit(folder, "added" if added else "official")


def select_best_candidates(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one code table row per unmatched code, using its most frequent type and description pair."""
    with_code = incidents.select(*WORDING).filter(isnotnull("iucr"))
    description_counts = count_by(
        filter_unmatched(with_code, codes).fillna(""), *WORDING
    )
    best = description_counts.groupBy("iucr").agg(
        most_frequent("primary_type", "description").alias("wording")
    )
    return build_code_candidates(best.select("iucr", "wording.*"))


def repair_code_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the best candidate for each missing code into a stored code table, so every non-null code matches.

    Inserted rows have ``added`` set to true. The job is idempotent for a given ``output_dir``.
    """
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    table = StoredCodeTable(spark, output_dir or new_folder(spark, "code-table"))
    table.create(codes)
    table.insert_missing(checkpoint(select_best_candidates(incidents, table.read())))
    return table.read()
