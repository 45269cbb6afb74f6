"""Data quality checks: cross-field consistency of incidents and fuzzy matching of mistyped block names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    struct,
    trim,
    when,
    year,
)

from blotter.functions.geo import (
    CITY_CENTRE,
    ROW_POINT,
    Point,
    distance_km,
    is_finite,
    is_located,
    is_on_plane,
)
from blotter.functions.text import ascii_upper
from blotter.operators.grouping import count_by
from blotter.operators.joins import lookup_join
from blotter.sources.tables import read_table, read_tables
from blotter.workspace import checkpoint

DISTRICT_WIDTH = 3
# The ways an entered name can differ from the registered one, in descending order of match confidence.
MATCH_KINDS = ("case or spaces", "one typo", "cut short")

_LOCATION_TEXT_PATTERN = r"\A\((-?[0-9.]+), (-?[0-9.]+)\)\z"
_COORDINATE_TOLERANCE_DEGREES = 1e-6


def build_consistency_rules(centre: Point, city_radius_km: float) -> dict[str, Column]:
    """Return a predicate per rule: true if the row passes, false if it fails, and null if the rule does not apply."""
    has_latitude, has_longitude = (
        coalesce(is_finite(axis), lit(False)) for axis in ROW_POINT
    )
    extracted = [
        nullif(regexp_extract("location_text", _LOCATION_TEXT_PATTERN, group), lit(""))
        for group in (1, 2)
    ]
    errors = [
        F.abs(text.try_cast("double") - col(axis))
        for text, axis in zip(extracted, ROW_POINT)
    ]
    return {
        "year_matches_date": col("occurred_year") == year("occurred_on"),
        "updated_after_occurrence": col("updated_on") >= col("occurred_on"),
        "district_keeps_its_zeros": length("district") >= DISTRICT_WIDTH,
        "both_coordinates_or_neither": has_latitude == has_longitude,
        "position_in_the_city": when(
            is_located(), distance_km(centre) <= city_radius_km
        ),
        "position_also_on_the_plane": when(is_located(), is_on_plane()),
        "location_text_matches_position": when(
            is_located(), greatest(*errors) <= _COORDINATE_TOLERANCE_DEGREES
        ),
    }


def incident_consistency_audit(
    spark: SparkSession,
    data_dir: str,
    centre: Point = CITY_CENTRE,
    city_radius_km: float = 50.0,
) -> DataFrame:
    """For each consistency rule, report the number of incidents checked, the violation count and the lowest failing id.

    All rules are evaluated in one scan, so this is cheap enough to run after every load.
    """
    rules = build_consistency_rules(centre, city_radius_km)
    rule_results = read_table(spark, data_dir, "incidents").withColumns(rules)
    aggregates = [
        struct(
            lit(rule).alias("rule"),
            count(rule).alias("n_checked"),
            count_if(~col(rule)).alias("n_broken"),
            F.min(when(~col(rule), col("id"))).alias("example_id"),
        ).alias(rule)
        for rule in rules
    ]
    return rule_results.agg(*aggregates).select(inline(array(*rules)))


def match_miskeyed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match incident block names that are missing from the street register to registered blocks.

    A name matches if it differs in case or spaces, by one edit (substitution, deletion, insertion or transposition),
    or by truncation. Digits must match exactly, since a different house number means a different block.
    ``registered_block`` is null if there is no match, or if several blocks tie on the best ``match_kind``.

    To avoid pairwise comparison, both sides are expanded into match patterns, which serve as equi-join keys.
    """
    incidents, register = read_tables(spark, data_dir, "incidents", "street_blocks")
    block_counts = count_by(incidents.filter(isnotnull("block")), "block")
    unmatched = checkpoint(
        _normalise_block_names(block_counts.join(register, "block", "left_anti"))
    )
    register = _normalise_block_names(register.select("block"))
    # Skip longer names: they cannot match, and total pattern size is quadratic in name length.
    max_length = register.agg(F.max(length("name")) + 1).scalar()
    patterns = checkpoint(
        _build_lookup_patterns(unmatched.filter(length("name") <= max_length)).dropna()
    )

    keys = ["pattern", "digits"]
    block_bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    matches = lookup_join(
        _build_register_patterns(register).dropna(),
        patterns.select(*keys).distinct(),
        keys,
        "left_semi",
    )
    matches = (
        matches.selectExpr(*keys, "block AS first", "block AS last")
        .groupBy(*keys)
        .agg(*block_bounds)
    )
    best_matches = (
        lookup_join(patterns, checkpoint(matches), keys)
        .groupBy("block", "kind")
        .agg(*block_bounds)
        .groupBy("block")
        .agg(F.min(struct("kind", "first", "last")).alias("best"))
    )
    return unmatched.join(best_matches, "block", "left").select(
        "block",
        "n",
        get(lit(list(MATCH_KINDS)), "best.kind").alias("match_kind"),
        when(col("best.first") == col("best.last"), col("best.first")).alias(
            "registered_block"
        ),
    )


def _normalise_block_names(blocks: DataFrame) -> DataFrame:
    name = ascii_upper(trim(regexp_replace("block", " {2,}", " ")))
    return blocks.withColumns(
        {"name": name, "digits": regexp_replace("block", "[^0-9]+", "")}
    )


# Normalised names have no lower-case ASCII, so "x" (any single character) and "z" (any suffix) are safe wildcards.
def _build_register_patterns(register: DataFrame) -> DataFrame:
    """Return one row for each ``pattern`` that a registered name matches."""
    return _explode_char_positions(register).selectExpr(
        "block",
        "digits",
        """stack(2,
            if(i > length(name), name, overlay(name, 'x', i, 1)),
            if(i < length(name), concat(left(name, i), 'z'), NULL)
        ) AS pattern""",
    )


def _build_lookup_patterns(unmatched: DataFrame) -> DataFrame:
    """Return one row for each candidate ``pattern`` of an unmatched name; ``kind`` indexes into ``MATCH_KINDS``."""
    return _explode_char_positions(unmatched).selectExpr(
        "block",
        "digits",
        """stack(6,
            0, if(i = 1, name, NULL),
            1, overlay(name, 'x', i, 1),
            1, overlay(name, 'x', i, 0),
            1, overlay(name, '', i, 1),
            1, overlay(name, reverse(substring(name, i, 2)), i, 2),
            2, if(i = 1, concat(name, 'z'), NULL)
        ) AS (kind, pattern)""",
    )


def _explode_char_positions(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("i", explode(sequence(lit(1), length("name") + 1)))
