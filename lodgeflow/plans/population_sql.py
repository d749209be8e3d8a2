"""SQL statements (DuckDB dialect) of the population-basis and request jobs."""

from lodgeflow.plans.facts_sql import CODE_LISTS_SQL

DEFINITIONS_CTE = """
definitions AS (
  SELECT DISTINCT destination, definition FROM facts_history WHERE definition LIKE 'N%'
),
bases AS (
  SELECT destination, definition,
         CASE WHEN definition LIKE '%S' THEN 'POPS' ELSE 'POP' END AS basis
  FROM definitions
)
"""

DISTINCT_DEFINITIONS_SQL = "WITH " + DEFINITIONS_CTE + "SELECT destination, definition FROM definitions"
ORDER_DEFINITIONS_SQL = DISTINCT_DEFINITIONS_SQL + " ORDER BY destination"
POPULATION_BASIS_SQL = "WITH " + DEFINITIONS_CTE + "SELECT destination, definition, basis FROM bases"

TARGETS_CTE = (
    CODE_LISTS_SQL
    + ","
    + DEFINITIONS_CTE
    + """,
reverse AS (
  SELECT label, arg_max(code, first_pos) AS code FROM effective
  WHERE list_kind = 'destination' GROUP BY label
),
targets AS (
  SELECT b.destination, r.code,
         CASE WHEN bool_or(b.basis = 'POPS') THEN 'POPS' ELSE 'POP' END AS basis
  FROM bases b JOIN reverse r ON r.label = b.destination
  GROUP BY b.destination, r.code
)
"""
)

POPULATION_TARGETS_SQL = "WITH " + TARGETS_CTE + "SELECT destination, code, basis FROM targets"

POPULATION_REQUESTS_SQL = (
    "WITH "
    + TARGETS_CTE
    + """
SELECT t.code, t.basis, CAST(y.year AS BIGINT) AS year
FROM targets t, (SELECT unnest(range(2025, 2027)) AS year) y
"""
)

REFRESH_SCOPE_SQL = (
    "WITH "
    + CODE_LISTS_SQL
    + """
SELECT d.code AS destination, 'N:A' AS definition, CAST(y.year AS BIGINT) AS year
FROM dest d, (SELECT unnest(range(2024, 2027)) AS year) y
"""
)
