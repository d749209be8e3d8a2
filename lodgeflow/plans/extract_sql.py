"""SQL statements (DuckDB dialect) of the extract jobs, over a view named ``raw_counts``."""

from lodgeflow.plans.facts_sql import CODE_LISTS_SQL

DECIMAL = r"'-?[0-9]+(\.[0-9]+)?'"

LATEST_RAW_CTE = """
latest_raw AS (
  SELECT DISTINCT r.destination, r.definition, r.market, r.year, r.month, r.value,
         r.extract_id, r.landed_at
  FROM raw_counts r
  JOIN (SELECT destination, year, max(landed_at) AS landed_at FROM raw_counts
        GROUP BY destination, year) l
    ON r.destination = l.destination AND r.year = l.year AND r.landed_at = l.landed_at
)
"""

LATEST_RAW_ROWS_SQL = "WITH " + LATEST_RAW_CTE + "SELECT * FROM latest_raw"

VALUE_REVISIONS_SQL = """
WITH landings AS (SELECT DISTINCT destination, year, landed_at FROM raw_counts),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY destination, year ORDER BY landed_at DESC) AS rk
  FROM landings
),
pairs AS (
  SELECT l.destination, l.year, l.landed_at AS l_at, p.landed_at AS p_at
  FROM ranked l JOIN ranked p
    ON l.destination = p.destination AND l.year = p.year AND l.rk = 1 AND p.rk = 2
),
new_v AS (
  SELECT r.destination, r.definition, r.market, r.year, r.month, max(r.value) AS value,
         max(pairs.l_at) AS landed_at
  FROM raw_counts r JOIN pairs
    ON r.destination = pairs.destination AND r.year = pairs.year AND r.landed_at = pairs.l_at
  GROUP BY r.destination, r.definition, r.market, r.year, r.month
),
old_v AS (
  SELECT r.destination, r.definition, r.market, r.year, r.month, max(r.value) AS value
  FROM raw_counts r JOIN pairs
    ON r.destination = pairs.destination AND r.year = pairs.year AND r.landed_at = pairs.p_at
  GROUP BY r.destination, r.definition, r.market, r.year, r.month
)
SELECT n.destination, n.definition, n.market, n.year, n.month,
       o.value AS old_value, n.value AS new_value,
       CASE WHEN o.destination IS NULL THEN 'new' ELSE 'revised' END AS change,
       n.landed_at
FROM new_v n LEFT JOIN old_v o
  ON n.destination = o.destination AND n.definition IS NOT DISTINCT FROM o.definition
 AND n.market = o.market AND n.year = o.year AND n.month = o.month
WHERE o.destination IS NULL OR n.value IS DISTINCT FROM o.value
"""

DUPLICATE_RAW_KEYS_SQL = """
SELECT destination, definition, market, year, month, count(*) AS row_count,
       count(DISTINCT value) AS distinct_values, count(DISTINCT landed_at) AS landings
FROM raw_counts
GROUP BY destination, definition, market, year, month
HAVING count(*) >= 2
"""

COUNTED = (
    "regexp_full_match(month, '[0-9]+') AND TRY_CAST(month AS BIGINT) BETWEEN 1 AND 12 "
    f"AND regexp_full_match(value, {DECIMAL}) AND TRY_CAST(value AS DOUBLE) > 0"
)

REPORTING_COVERAGE_SQL = f"""
SELECT CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month,
       count(DISTINCT destination) AS destinations, count(*) AS row_count
FROM raw_counts
WHERE regexp_full_match(year, '[0-9]{{4}}') AND {COUNTED}
GROUP BY 1, 2
"""

ANNUAL_VS_MONTHS_SQL = (
    "WITH "
    + LATEST_RAW_CTE
    + f""",
t AS (
  SELECT *,
         CASE WHEN regexp_full_match(month, '[0-9]+') THEN TRY_CAST(month AS BIGINT) END AS m,
         coalesce({COUNTED}, false) AS counted
  FROM latest_raw WHERE definition IS NOT NULL
),
s AS (
  SELECT destination, definition, market, year,
         max(CASE WHEN m = 13 AND regexp_full_match(value, '-?[0-9]+')
                  THEN TRY_CAST(value AS BIGINT) END) AS annual,
         CAST(sum(CASE WHEN m BETWEEN 1 AND 12 AND counted
                       THEN CAST(trunc(TRY_CAST(value AS DOUBLE)) AS BIGINT) END) AS BIGINT) AS month_sum,
         count(CASE WHEN m BETWEEN 1 AND 12 THEN 1 END) AS n_rows,
         count(DISTINCT CASE WHEN m BETWEEN 1 AND 12 THEN m END) AS n_months,
         count(CASE WHEN m BETWEEN 1 AND 12 AND counted THEN 1 END) AS n_counted,
         count(CASE WHEN m = 13 THEN 1 END) AS n_annual
  FROM t GROUP BY destination, definition, market, year
)
SELECT destination, definition, market, year, annual, month_sum, annual - month_sum AS difference
FROM s
WHERE n_rows = 12 AND n_months = 12 AND n_counted = 12 AND n_annual = 1 AND annual IS NOT NULL
"""
)

READ_RAW_COUNTS_VALIDATED_SQL = (
    "WITH "
    + CODE_LISTS_SQL
    + f"""
SELECT r.*,
  CASE WHEN r.definition IS NULL THEN 'null_definition'
       WHEN NOT coalesce(regexp_full_match(r.year, '[0-9]{{4}}')
                         AND regexp_full_match(r.month, '[0-9]+')
                         AND TRY_CAST(r.month AS BIGINT) BETWEEN 1 AND 13, false) THEN 'bad_period'
       WHEN r.destination NOT IN (SELECT code FROM dest) THEN 'unknown_destination'
       WHEN r.market NOT IN (SELECT code FROM mkt) THEN 'unknown_market'
       WHEN r.value IS NOT NULL AND (
              CASE WHEN TRY_CAST(r.month AS BIGINT) = 13
                   THEN NOT regexp_full_match(r.value, '-?[0-9]+') OR TRY_CAST(r.value AS BIGINT) IS NULL
                   ELSE NOT regexp_full_match(r.value, {DECIMAL}) END) THEN 'bad_value'
  END AS problem
FROM raw_counts r
"""
)
