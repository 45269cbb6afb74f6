"""DuckDB reference queries for the heat map and hotspot jobs."""

from blotter.plans.populations_sql import PLANE_POINTS

KERNEL_DENSITY_GRID = f"""
WITH around AS (
    SELECT x, y, floor(x / 500)::BIGINT + east AS cx, floor(y / 500)::BIGINT + north AS cy
    FROM {PLANE_POINTS}, range(-3, 4) e(east), range(-3, 4) n(north)
)
SELECT cx::INTEGER AS cell_x, cy::INTEGER AS cell_y, count(*) AS n_near,
       sum(pow(1 - squared / 1e6, 2)) * 3 / (pi() * pow(0.3048, 2)) AS density_per_km2
FROM (SELECT cx, cy, pow(500 * cx + 250 - x, 2) + pow(500 * cy + 250 - y, 2) AS squared FROM around)
WHERE squared < 1e6 GROUP BY cx, cy
"""

_IN_NEIGHBOURHOOD = "b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1 AND b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1"

HOTSPOT_SIGNIFICANCE = f"""
WITH counted AS (
    SELECT floor(x / 1000)::INTEGER AS cell_x, floor(y / 1000)::INTEGER AS cell_y, count(*) AS n
    FROM {PLANE_POINTS} GROUP BY ALL
),
cells AS (
    SELECT a.*, least(a.n, coalesce(max(b.n) FILTER (a.cell_x <> b.cell_x OR a.cell_y <> b.cell_y), 1)) AS level
    FROM counted a JOIN counted b ON {_IN_NEIGHBOURHOOD} GROUP BY a.cell_x, a.cell_y, a.n
),
around AS (
    SELECT a.cell_x, a.cell_y, a.n, a.level, count(*) AS cells_around, sum(b.n)::BIGINT AS n_around,
           sum(b.level) AS level_around, (SELECT count(*) FROM cells) AS n_cells
    FROM cells a JOIN cells b ON {_IN_NEIGHBOURHOOD} GROUP BY a.cell_x, a.cell_y, a.n, a.level
),
scaled AS (SELECT *, sqrt(cells_around * (n_cells - cells_around) / nullif(n_cells - 1, 0)) AS scale FROM around)
SELECT cell_x, cell_y, n, cells_around, n_around,
       (n_around - cells_around * avg(n) OVER ()) / nullif(scale * stddev_pop(n) OVER (), 0) AS z_score,
       (level_around - cells_around * avg(level) OVER ()) / nullif(scale * stddev_pop(level) OVER (), 0)
           AS area_z_score,
       CASE WHEN area_z_score >= 3 THEN 'area' WHEN z_score >= 3 THEN 'address' END AS hot
FROM scaled
"""

HOTSPOT_BACKTEST = """
WITH cells AS (
    SELECT year(occurred_on)::INTEGER AS calendar_year,
           [floor(x_coordinate / 1000), floor(y_coordinate / 1000)] AS cell, count(*) AS n
    FROM incidents SEMI JOIN offence_codes ON code = iucr AND is_index
    WHERE occurred_on IS NOT NULL AND abs(x_coordinate::BIGINT) + abs(y_coordinate::BIGINT) > 0 GROUP BY ALL
),
patrolled AS (
    SELECT * FROM (
        SELECT calendar_year + 1 AS calendar_year, cell, (SELECT count(DISTINCT cell) FROM cells) AS area,
               row_number() OVER (PARTITION BY calendar_year ORDER BY n DESC, cell) AS place
        FROM cells
    ) JOIN (VALUES (1), (5), (10)) budgets(area_percent) ON place <= ceil(area * area_percent / 100)
)
SELECT calendar_year, area_percent, n_offences, count(*) AS n_cells, coalesce(sum(n), 0)::BIGINT AS n_caught,
       n_caught / n_offences AS hit_rate, hit_rate / (n_cells / area) AS accuracy_index
FROM patrolled LEFT JOIN cells USING (calendar_year, cell)
JOIN (SELECT calendar_year, sum(n)::BIGINT AS n_offences FROM cells GROUP BY ALL) USING (calendar_year)
GROUP BY calendar_year, area_percent, n_offences, area
"""
