"""DuckDB reference queries for the near-repeat jobs, using pairwise comparison of incidents."""

from blotter.plans.populations_sql import LOCATED, distance_sql

_EVENTS = f"""
SELECT DISTINCT id, iucr, occurred_on, latitude, longitude FROM {LOCATED}
WHERE iucr IS NOT NULL AND occurred_on IS NOT NULL
"""
_PAIR_DISTANCE_KM = distance_sql(
    "a.latitude", "a.longitude", "b.latitude", "b.longitude"
)


def _pairs_sql(min_days: int, max_days: int) -> str:
    return f"""
    SELECT a.id, b.id AS other, gap
    FROM (SELECT *, unnest(range({min_days}, {max_days + 1}))::INTEGER AS gap FROM taken) a
    JOIN taken b ON b.iucr = a.iucr AND b.occurred_on = a.occurred_on - gap
    WHERE b.id <> a.id AND {_PAIR_DISTANCE_KM} <= 0.2
    """


NEAR_REPEAT_COUNTS = f"""
WITH taken AS ({_EVENTS})
SELECT id, count(other) AS n_forerunners, min(gap) AS days_since_last
FROM taken LEFT JOIN ({_pairs_sql(1, 7)}) USING (id) GROUP BY id
"""

NEAR_REPEAT_SERIES = f"""
WITH RECURSIVE taken AS ({_EVENTS}),
links AS MATERIALIZED ({_pairs_sql(-7, 7)}),
reached(id, other) AS (
    SELECT id, id FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT reached.id, first(other ORDER BY occurred_on, other) AS series_id, count(*) AS series_size
FROM reached JOIN taken ON taken.id = other GROUP BY reached.id
"""

# The variance uses Barton and David's formula, based on pairs of close pairs with and without a shared incident.
NEAR_REPEAT_SIGNIFICANCE = f"""
WITH taken AS ({_EVENTS}),
compared AS (
    SELECT a.iucr, a.id, abs(a.occurred_on - b.occurred_on) <= 7 AS in_time,
           b.id IS NOT NULL AND {_PAIR_DISTANCE_KM} <= 0.2 AS in_space
    FROM taken a LEFT JOIN taken b ON b.iucr = a.iucr AND b.id <> a.id
),
degrees AS (
    SELECT iucr, count(*) FILTER (in_time) AS t, count(*) FILTER (in_space) AS s,
           count(*) FILTER (in_space AND in_time) AS x
    FROM compared GROUP BY iucr, id
),
moments AS (
    SELECT iucr, count(*) AS n, sum(t) / 2 AS close_in_time, sum(s) / 2 AS close_in_space, sum(x) / 2 AS close_in_both,
           2 * close_in_time * close_in_space / nullif(n * (n - 1), 0) AS expected_in_both,
           coalesce(expected_in_both - expected_in_both ** 2, 0)
           + coalesce(sum(s * (s - 1)) * sum(t * (t - 1)) / nullif(n * (n - 1) * (n - 2), 0), 0)
           + coalesce(4 * (close_in_space * (close_in_space - 1) - sum(s * (s - 1)))
                        * (close_in_time * (close_in_time - 1) - sum(t * (t - 1)))
                        / nullif(n * (n - 1) * (n - 2) * (n - 3), 0), 0) AS variance_in_both
    FROM degrees GROUP BY iucr
),
fitted AS (
    SELECT *, nullif(expected_in_both, 0) AS m, least(greatest(m, close_in_both - 0.5), close_in_both + 0.5) AS k,
           m / greatest(variance_in_both / m - 1, 1e-9) AS r, (k - m) / (m + r) AS u
    FROM moments
)
SELECT * EXCLUDE (m, k, r, u), close_in_both / m AS knox_ratio,
       sign(k - m) * sqrt(2 * greatest(k * ln(k / m) - (k + r) * if(abs(u) < 1e-5, u - u * u / 2, ln(1 + u)), 0))
           AS z_score
FROM fitted
"""
