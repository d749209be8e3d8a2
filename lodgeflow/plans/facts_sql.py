"""The fact build written as plain SQL (DuckDB dialect), one CTE per step.

This is an independent statement of what the build computes: it uses ``GROUP BY`` / ``HAVING``
and set membership instead of the month bit masks of the Spark plan, so tests can compare the
two. Views are named after the tables: ``raw_counts``, ``destination_codes``, ``market_codes``.
"""

from lodgeflow.constants import BLOCKED_DESTINATION_CODES

BLOCKED_DESTINATIONS_SQL = ", ".join(f"'{code}'" for code in BLOCKED_DESTINATION_CODES)

CODE_LISTS_SQL = f"""
excluded AS (
  SELECT 'destination' AS list_kind, code, label, pos FROM destination_codes
  WHERE code NOT IN ({BLOCKED_DESTINATIONS_SQL})
  UNION ALL
  SELECT 'market', code, label, pos FROM market_codes WHERE code <> 'NG'
),
effective AS (
  SELECT list_kind, code, arg_max(label, pos) AS label, min(pos) AS first_pos
  FROM excluded GROUP BY list_kind, code
),
dest AS (SELECT code, label FROM effective WHERE list_kind = 'destination'),
mkt AS (SELECT code, label FROM effective WHERE list_kind = 'market')
"""

RAW_SOURCE = "__raw__"

FACT_STEPS_TEMPLATE = (
    "WITH "
    + CODE_LISTS_SQL
    + r""",
known AS (
  SELECT r.* FROM __raw__ r
  WHERE r.destination IN (SELECT code FROM dest) AND r.market IN (SELECT code FROM mkt)
),
decoded AS (
  SELECT d.label AS destination, r.definition, m.label AS market, r.year, r.month, r.value,
         r.extract_id, r.landed_at
  FROM __raw__ r JOIN dest d ON r.destination = d.code JOIN mkt m ON r.market = m.code
),
dated AS (
  SELECT destination, definition, market, CAST(year AS BIGINT) AS year,
         CAST(month AS BIGINT) AS month, value,
         CASE WHEN CAST(month AS BIGINT) = 13 THEN make_date(CAST(year AS BIGINT), 12, 31)
              ELSE make_date(CAST(year AS BIGINT), CAST(month AS BIGINT), 1) END AS date
  FROM decoded
  WHERE regexp_full_match(year, '[0-9]{4}')
    AND regexp_full_match(month, '[0-9]+')
    AND TRY_CAST(month AS BIGINT) BETWEEN 1 AND 13
),
typed AS (
  SELECT destination, definition, market, year, month,
         CASE WHEN month = 13 THEN
                CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN CAST(TRY_CAST(value AS BIGINT) AS DOUBLE) END
              WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN CAST(value AS DOUBLE)
         END AS value,
         date
  FROM dated
),
split AS (
  SELECT *, CASE WHEN month = 13 THEN 'annual' ELSE 'monthly' END AS grain
  FROM typed WHERE month <> 13 OR value IS NOT NULL
),
monthly AS (
  SELECT destination, definition, market, year, month, value, date FROM split WHERE grain = 'monthly'
),
positive AS (SELECT * FROM monthly WHERE value > 0),
jan_series AS (
  SELECT DISTINCT destination, definition, market, year FROM monthly
  WHERE month = 1 AND value > 0 AND definition IS NOT NULL
),
january AS (
  SELECT m.* FROM monthly m
  JOIN jan_series j USING (destination, definition, market, year)
),
gap_free AS (
  SELECT destination, definition, market, year FROM positive
  WHERE definition IS NOT NULL
  GROUP BY destination, definition, market, year
  HAVING count(DISTINCT month) = max(month)
),
valid AS (
  SELECT p.destination, p.definition, p.market, p.year, p.month,
         CAST(trunc(p.value) AS BIGINT) AS value, p.date
  FROM positive p JOIN gap_free g USING (destination, definition, market, year)
),
fallback AS (
  SELECT destination, definition, market, year, month, CAST(value AS BIGINT) AS value, date
  FROM split
  WHERE grain = 'annual' AND destination NOT IN (SELECT destination FROM valid)
),
united AS (SELECT * FROM valid UNION ALL SELECT * FROM fallback),
keyed AS (SELECT * FROM united WHERE definition IS NOT NULL),
season_sets AS (
  SELECT destination, definition, market, year,
         count(DISTINCT CASE WHEN month IN (12, 1, 2) THEN month END) = 3 AS winter,
         count(DISTINCT CASE WHEN month IN (3, 4, 5) THEN month END) = 3 AS spring,
         count(DISTINCT CASE WHEN month IN (6, 7, 8) THEN month END) = 3 AS summer,
         count(DISTINCT CASE WHEN month IN (9, 10, 11) THEN month END) = 3 AS fall
  FROM keyed GROUP BY destination, definition, market, year
),
seasoned AS (
  SELECT k.destination, k.definition, k.market, k.year, k.month, k.value, k.date,
         CASE WHEN k.month IN (12, 1, 2) AND s.winter THEN 'Winter'
              WHEN k.month IN (3, 4, 5) AND s.spring THEN 'Spring'
              WHEN k.month IN (6, 7, 8) AND s.summer THEN 'Summer'
              WHEN k.month IN (9, 10, 11) AND s.fall THEN 'Fall' END AS season
  FROM keyed k JOIN season_sets s USING (destination, definition, market, year)
),
premier AS (
  SELECT destination, definition, year, CAST(sum(value) AS BIGINT) AS total FROM seasoned
  WHERE market = 'Total foreign and domestic'
  GROUP BY destination, definition, market, year
  HAVING sum(value) >= 2000000
),
tiered AS (
  SELECT s.*, CASE WHEN EXISTS (
           SELECT 1 FROM premier p
           WHERE p.destination = s.destination AND p.definition = s.definition AND p.year = s.year)
         THEN 'Premier League City' ELSE 'Second Division City' END AS city_category
  FROM seasoned s
),
four_keys AS (
  SELECT destination, definition, market, year FROM tiered WHERE season IS NOT NULL
  GROUP BY destination, definition, market, year HAVING count(DISTINCT season) = 4
),
four AS (SELECT t.* FROM tiered t JOIN four_keys USING (destination, definition, market, year)),
totals AS (
  SELECT destination, definition, market, year, CAST(99 AS BIGINT) AS month,
         CAST(sum(value) AS BIGINT) AS value, make_date(year, 1, 1) AS date,
         'Full year' AS season, city_category
  FROM four GROUP BY destination, definition, market, year, city_category
),
appended AS (
  SELECT destination, definition, market, year, month, value, date, season, city_category FROM tiered
  UNION ALL
  SELECT destination, definition, market, year, month, value, date, season, city_category FROM totals
),
built AS (
  SELECT destination, definition, market, year, month, value, date,
         CASE WHEN month = 13 THEN 'Full year' ELSE season END AS season, city_category
  FROM appended
)
"""
)


def fact_steps_sql(raw: str = "raw_counts", before: str = "") -> str:
    """The step CTEs over extract rows named ``raw``; ``before`` adds CTEs ahead of them."""
    text = FACT_STEPS_TEMPLATE.replace(RAW_SOURCE, raw)
    if before:
        text = "WITH " + before.strip().rstrip(",") + ",\n" + text[len("WITH "):]
    return text


FACT_STEPS_SQL = fact_steps_sql()


def _select(cols: str, source: str) -> str:
    return f"{FACT_STEPS_SQL}SELECT {cols} FROM {source}"


TYPED = "destination, definition, market, year, month, value, date"
TIERED = TYPED + ", season, city_category"
RAW = "destination, definition, market, year, month, value, extract_id, landed_at"

KNOWN_CODES_SQL = _select(RAW, "known")
DECODE_LABELS_SQL = _select(RAW, "decoded")
PERIOD_DATE_SQL = _select(TYPED, "dated")
COERCE_TYPES_SQL = _select(TYPED, "typed")
SPLIT_GRAIN_SQL = _select(TYPED + ", grain", "split")
POSITIVE_VALUES_SQL = _select(TYPED, "positive")
JANUARY_GATE_SQL = _select(TYPED, "january")
CONTIGUOUS_MONTHS_SQL = _select(TYPED, "valid")
ANNUAL_FALLBACK_SQL = _select(TYPED, "fallback")
UNION_GRAINS_SQL = _select(TYPED, "united")
COMPLETE_SEASONS_SQL = _select(TYPED + ", season", "seasoned")
PREMIER_TOTALS_SQL = _select("destination, definition, year, total", "premier")
ATTACH_CATEGORY_SQL = _select(TIERED, "tiered")
FOUR_SEASON_SERIES_SQL = _select(TIERED, "four")
FULL_YEAR_TOTALS_SQL = _select(TIERED, "totals")
APPEND_TOTALS_SQL = _select(TIERED, "appended")
LABEL_ANNUAL_SQL = _select(TIERED, "built")
BUILD_FACTS_SQL = LABEL_ANNUAL_SQL

DROPPED_SERIES_SQL = (
    FACT_STEPS_SQL
    + """,
monthly_series AS (
  SELECT destination, definition, market, year,
         bool_or(month = 1 AND value > 0) AS has_january,
         list_sort(list_distinct(list(month) FILTER (WHERE value > 0))) AS months
  FROM monthly
  WHERE destination IS NOT NULL AND definition IS NOT NULL AND market IS NOT NULL
  GROUP BY destination, definition, market, year
)
SELECT s.destination, s.definition, s.market, s.year,
       CASE WHEN coalesce(s.has_january, false) THEN 'gap' ELSE 'no_january' END AS reason,
       coalesce(s.months, []) AS months
FROM monthly_series s
WHERE NOT EXISTS (
  SELECT 1 FROM gap_free g
  WHERE g.destination = s.destination AND g.definition = s.definition
    AND g.market = s.market AND g.year = s.year)
"""
)

SERIES_QUALITY_SQL = (
    FACT_STEPS_SQL
    + """,
monthly_series AS (
  SELECT destination, definition, market, year,
         CASE WHEN count(CASE WHEN value > 0 THEN 1 END) > 0
                   AND count(DISTINCT CASE WHEN value > 0 THEN month END)
                       = max(CASE WHEN value > 0 THEN month END)
              THEN 1 ELSE 0 END AS kept
  FROM monthly
  WHERE destination IS NOT NULL AND definition IS NOT NULL AND market IS NOT NULL
  GROUP BY destination, definition, market, year
)
SELECT destination, year, count(*) AS series, CAST(sum(kept) AS BIGINT) AS kept,
       CAST(count(*) - sum(kept) AS BIGINT) AS dropped
FROM monthly_series GROUP BY destination, year
"""
)

EXCLUDE_CODES_SQL = "WITH " + CODE_LISTS_SQL + "SELECT list_kind, code, label, pos FROM excluded"
LAST_PER_KEY_SQL = "WITH " + CODE_LISTS_SQL + "SELECT list_kind, code, label, first_pos FROM effective"
CODE_LABEL_CHANGES_SQL = (
    "WITH "
    + CODE_LISTS_SQL
    + """
SELECT e.code, e.label,
       list_sort(list_filter(list_distinct(list(x.label)), lambda l: l <> e.label)) AS previous_labels
FROM effective e JOIN excluded x ON x.list_kind = e.list_kind AND x.code = e.code
WHERE e.list_kind = 'destination'
GROUP BY e.code, e.label
HAVING count(DISTINCT x.label) >= 2
"""
)
LABEL_COLLISIONS_SQL = (
    "WITH "
    + CODE_LISTS_SQL
    + """
SELECT label, list_sort(list(code)) AS codes FROM effective
WHERE list_kind = 'destination' GROUP BY label HAVING count(*) >= 2
"""
)
REVERSE_LOOKUP_SQL = (
    "WITH "
    + CODE_LISTS_SQL
    + """
SELECT label, arg_max(code, first_pos) AS code FROM effective
WHERE list_kind = 'destination' GROUP BY label
"""
)
