"""DuckDB reference queries for the trend jobs."""

from blotter.plans.loading_sql import parsed_lines_sql

WEEKDAY_HOUR_COUNTS = f"""
SELECT isodow(occurred_on)::INTEGER AS weekday_no,
       hour(strptime(f[3], '%m/%d/%Y %I:%M:%S %p'))::INTEGER AS hour_of_day, count(*) AS n
FROM {parsed_lines_sql("incident_lines")} WHERE reason IS NULL AND occurred_on IS NOT NULL GROUP BY ALL
"""

MONTHLY_INDEX_TREND = """
WITH months AS (
    SELECT primary_description, date_trunc('month', occurred_on)::DATE AS month_start, count(*) AS n,
           avg(arrest::INTEGER) AS arrest_rate
    FROM incidents JOIN offence_codes ON code = iucr AND is_index WHERE occurred_on IS NOT NULL GROUP BY ALL
)
SELECT m.*, coalesce(b.n, 0) AS n_year_before
FROM months m LEFT JOIN months b
    ON b.primary_description = m.primary_description AND b.month_start + INTERVAL 12 MONTH = m.month_start
"""

TOP_BLOCKS_PER_DISTRICT = """
SELECT district, row_number() OVER (PARTITION BY district ORDER BY n DESC, block)::INTEGER AS row_no, block, n,
       n / sum(n) OVER (PARTITION BY district) AS district_share
FROM (SELECT district, block, count(*) AS n FROM incidents GROUP BY ALL)
WHERE district IS NOT NULL AND block IS NOT NULL
QUALIFY row_no <= 10
"""

BLOCK_CONCENTRATION = """
WITH ranked AS (
    SELECT *, row_number() OVER busiest AS place, sum(size) OVER busiest - size AS in_busier,
           sum(size) OVER (PARTITION BY calendar_year)::BIGINT AS n
    FROM (SELECT year(occurred_on)::INTEGER AS calendar_year, block, count(*) AS size FROM incidents GROUP BY ALL)
    WHERE calendar_year IS NOT NULL AND block IS NOT NULL
    WINDOW busiest AS (PARTITION BY calendar_year ORDER BY size DESC, block)
)
SELECT calendar_year, n, count(*) AS n_blocks, count(*) FILTER (2 * in_busier < n) AS blocks_with_half,
       (n_blocks + 1 - 2 * sum(place * size) / n) / n_blocks AS gini
FROM ranked GROUP BY calendar_year, n
"""
