"""DuckDB reference queries for the data quality jobs."""

from blotter.plans.populations_sql import DISTANCE_FROM_CITY_CENTRE, IS_LOCATED

_PARSE_COORDINATE_TEMPLATE = r"try_cast(regexp_extract(location_text, '^\((-?[0-9.]+), (-?[0-9.]+)\)$', @) AS DOUBLE)"
_RULES = {
    "year_matches_date": "occurred_year = year(occurred_on)",
    "updated_after_occurrence": "updated_on >= occurred_on",
    "district_keeps_its_zeros": "length(district) >= 3",
    "both_coordinates_or_neither": "coalesce(isfinite(latitude), false) = coalesce(isfinite(longitude), false)",
    "position_in_the_city": f"CASE WHEN {IS_LOCATED} THEN {DISTANCE_FROM_CITY_CENTRE} <= 50 END",
    "position_also_on_the_plane": (
        f"CASE WHEN {IS_LOCATED} THEN coalesce(abs(x_coordinate::BIGINT) + abs(y_coordinate::BIGINT) > 0, false) END"
    ),
    "location_text_matches_position": (
        f"CASE WHEN {IS_LOCATED} THEN abs({_PARSE_COORDINATE_TEMPLATE.replace('@', '1')} - latitude) <= 1e-6 "
        f"AND abs({_PARSE_COORDINATE_TEMPLATE.replace('@', '2')} - longitude) <= 1e-6 END"
    ),
}

INCIDENT_CONSISTENCY_AUDIT = "UNION ALL".join(f"""
SELECT '{name}' AS rule, count(kept) AS n_checked, count(*) FILTER (NOT kept) AS n_broken,
       min(id) FILTER (NOT kept) AS example_id
FROM (SELECT id, {predicate} AS kept FROM incidents)
""" for name, predicate in _RULES.items())

_NORMALISED_BLOCK_COLUMNS = """
translate(trim(regexp_replace(block, ' +', ' ', 'g'), ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
AS name, regexp_replace(block, '[^0-9]', '', 'g') AS digits
"""

MATCH_MISKEYED_BLOCKS = f"""
WITH keyed AS (
    SELECT block, count(*) AS n, {_NORMALISED_BLOCK_COLUMNS} FROM incidents ANTI JOIN street_blocks USING (block)
    WHERE block IS NOT NULL GROUP BY block
),
compared AS (
    SELECT k.block, r.block AS meant,
           CASE WHEN k.name = r.name THEN 1 WHEN damerau_levenshtein(k.name, r.name) = 1 THEN 2
                WHEN length(k.name) + length(r.name) = 1 THEN 2
                WHEN length(k.name) > 0 AND starts_with(r.name, k.name) THEN 3 END AS kind
    FROM keyed k JOIN (SELECT block, {_NORMALISED_BLOCK_COLUMNS} FROM street_blocks) r USING (digits)
)
SELECT block, n, ['case or spaces', 'one typo', 'cut short'][min(kind)] AS match_kind,
       CASE WHEN count(meant) = 1 THEN min(meant) END AS registered_block
FROM keyed LEFT JOIN (FROM compared QUALIFY kind = min(kind) OVER (PARTITION BY block)) USING (block)
GROUP BY block, n
"""
