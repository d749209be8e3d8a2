"""SQL statements (DuckDB dialect) of the location, merge and full-load jobs.

They reuse the fact-build CTEs (see ``facts_sql``) over either the whole extract (``built``)
or its latest landings (the refreshed facts), then add the coordinate cache and the merge.
"""

from lodgeflow.plans.extract_sql import LATEST_RAW_CTE
from lodgeflow.plans.facts_sql import fact_steps_sql

GEO_STEPS = """,
misses AS (
  SELECT DISTINCT b.destination FROM built b
  WHERE NOT EXISTS (SELECT 1 FROM geo_cache g
                    WHERE g.destination = b.destination AND g.country IS NOT NULL)
),
aliased AS (
  SELECT m.destination, coalesce(a.query, m.destination) AS query
  FROM misses m LEFT JOIN geo_aliases a ON a.destination = m.destination
),
hits AS (
  SELECT query, arg_min(display_name, hit_rank) AS display_name,
         arg_min(latitude, hit_rank) AS latitude, arg_min(longitude, hit_rank) AS longitude
  FROM gazetteer GROUP BY query
),
resolved AS (
  SELECT a.destination,
         CASE WHEN h.display_name IS NOT NULL THEN string_split(h.display_name, ', ')[-1] END AS country,
         h.latitude, h.longitude
  FROM aliased a LEFT JOIN hits h ON h.query = a.query
),
upserted AS (
  SELECT destination, country, latitude, longitude FROM geo_cache
  WHERE destination NOT IN (SELECT destination FROM resolved)
  UNION ALL
  SELECT destination, country, latitude, longitude FROM resolved
),
located AS (
  SELECT b.destination, b.definition, b.market, b.year, b.month, b.value, b.date, b.season,
         b.city_category,
         g.country AS country, g.latitude AS latitude, g.longitude AS longitude
  FROM built b LEFT JOIN geo_cache g ON g.destination = b.destination
),
backfilled AS (
  SELECT b.destination, b.definition, b.market, b.year, b.month, b.value, b.date, b.season,
         b.city_category,
         coalesce(r.country, g.country) AS country,
         coalesce(r.latitude, g.latitude) AS latitude,
         coalesce(r.longitude, g.longitude) AS longitude
  FROM built b
  LEFT JOIN resolved r ON r.destination = b.destination
  LEFT JOIN geo_cache g ON g.destination = b.destination
)
"""

BUILT = "destination, definition, market, year, month, value, date, season, city_category"
LOCATED = BUILT + ", country, latitude, longitude"
STORED = (
    "destination, definition, market, year, month, value, date, city_category, season, "
    "country, latitude, longitude"
)

GEO_OVER_BUILD = fact_steps_sql() + GEO_STEPS
GEO_OVER_LATEST = fact_steps_sql("latest_raw", LATEST_RAW_CTE) + GEO_STEPS

SCAN_GEO_CACHE_SQL = "SELECT destination, country, latitude, longitude FROM geo_cache"
GEO_LOOKUP_SQL = GEO_OVER_BUILD + f"SELECT {LOCATED} FROM located"
GEO_MISSES_SQL = GEO_OVER_BUILD + "SELECT destination FROM misses"
GEOCODE_ALIAS_SQL = GEO_OVER_BUILD + "SELECT destination, query FROM aliased"
RESOLVE_PLACES_SQL = GEO_OVER_BUILD + "SELECT destination, country, latitude, longitude FROM resolved"
GEO_CACHE_UPSERT_SQL = GEO_OVER_BUILD + "SELECT * FROM upserted"
OVERWRITE_GEO_CACHE_SQL = GEO_CACHE_UPSERT_SQL
GEO_BACKFILL_SQL = GEO_OVER_BUILD + f"SELECT {LOCATED} FROM backfilled"

FULL_LOAD_FACTS_SQL = GEO_OVER_LATEST + f"SELECT {STORED} FROM backfilled"

KEY_MATCH = (
    "t.destination = s.destination AND t.definition = s.definition AND t.market = s.market "
    "AND t.year = s.year AND t.month = s.month"
)

MERGED_FACTS = f"""
SELECT t.destination, t.definition, t.market, t.year, t.month,
       CASE WHEN s.destination IS NOT NULL THEN s.value ELSE t.value END AS value,
       t.date, t.city_category, t.season, t.country, t.latitude, t.longitude
FROM facts_history t LEFT JOIN backfilled s ON {KEY_MATCH}
UNION ALL
SELECT {STORED} FROM backfilled s
WHERE NOT EXISTS (SELECT 1 FROM facts_history t WHERE {KEY_MATCH})
"""
MERGE_FACTS_SQL = GEO_OVER_LATEST + MERGED_FACTS
REFRESH_FACTS_SQL = MERGE_FACTS_SQL

# The merge of a store: refreshed rows that share the key of a stored row are set aside.
REFRESH_STORE_SQL = (
    GEO_OVER_LATEST
    + f""",
counted AS (
  SELECT *, count(*) OVER (PARTITION BY destination, definition, market, year, month) AS copies
  FROM backfilled
),
clear AS (
  SELECT * FROM counted s
  WHERE copies = 1 OR NOT EXISTS (SELECT 1 FROM facts_history t WHERE {KEY_MATCH})
)
"""
    + MERGED_FACTS.replace("backfilled", "clear")
)

REPAIR_STORED_FACTS_SQL = (
    GEO_OVER_LATEST
    + f""",
stored AS ({MERGED_FACTS}),
figures AS (
  SELECT DISTINCT destination, definition, market, year, month, value FROM stored
  WHERE month BETWEEN 1 AND 13
),
series AS (
  SELECT destination, definition, market, year,
         coalesce(list(DISTINCT month) FILTER (value IS NOT NULL AND month <= 12), []) AS held,
         sum(value) FILTER (month <= 12) AS in_months, sum(value) FILTER (month = 13) AS in_year
  FROM figures GROUP BY ALL
),
all_rows AS (
  SELECT f.*, s.held FROM figures f JOIN series s
    ON f.destination IS NOT DISTINCT FROM s.destination
   AND f.definition IS NOT DISTINCT FROM s.definition
   AND f.market IS NOT DISTINCT FROM s.market AND f.year IS NOT DISTINCT FROM s.year
  UNION ALL
  SELECT destination, definition, market, year, 99, in_months, held FROM series WHERE len(held) = 12
),
places AS (
  SELECT destination, max(country) AS country, max(latitude) AS latitude, max(longitude) AS longitude
  FROM stored GROUP BY destination
)
SELECT r.destination, r.definition, r.market, r.year, r.month, CAST(r.value AS BIGINT) AS value,
       CASE r.month WHEN 99 THEN make_date(r.year, 1, 1) WHEN 13 THEN make_date(r.year, 12, 31)
                    ELSE make_date(r.year, r.month, 1) END AS date,
       CASE WHEN EXISTS (
         SELECT 1 FROM series s
         WHERE s.market = 'Total foreign and domestic' AND coalesce(s.in_months, s.in_year) >= 2000000
           AND s.destination IS NOT DISTINCT FROM r.destination
           AND s.definition IS NOT DISTINCT FROM r.definition AND s.year IS NOT DISTINCT FROM r.year
       ) THEN 'Premier League City' ELSE 'Second Division City' END AS city_category,
       CASE WHEN r.month >= 13 THEN 'Full year'
            WHEN r.month IN (12, 1, 2) AND list_has_all(r.held, [12, 1, 2]) THEN 'Winter'
            WHEN r.month IN (3, 4, 5) AND list_has_all(r.held, [3, 4, 5]) THEN 'Spring'
            WHEN r.month IN (6, 7, 8) AND list_has_all(r.held, [6, 7, 8]) THEN 'Summer'
            WHEN r.month IN (9, 10, 11) AND list_has_all(r.held, [9, 10, 11]) THEN 'Fall' END AS season,
       coalesce(c.country, p.country) AS country, coalesce(c.latitude, p.latitude) AS latitude,
       coalesce(c.longitude, p.longitude) AS longitude
FROM all_rows r
LEFT JOIN places p ON p.destination IS NOT DISTINCT FROM r.destination
LEFT JOIN upserted c ON c.destination = r.destination
"""
)

MERGE_FACTS_CHANGES_SQL = (
    GEO_OVER_LATEST
    + f"""
SELECT s.destination, s.definition, s.market, s.year, s.month, 'update' AS action,
       t.value AS old_value, s.value AS new_value
FROM backfilled s JOIN facts_history t ON {KEY_MATCH}
UNION ALL
SELECT s.destination, s.definition, s.market, s.year, s.month, 'insert',
       CAST(NULL AS BIGINT), s.value
FROM backfilled s
WHERE NOT EXISTS (SELECT 1 FROM facts_history t WHERE {KEY_MATCH})
"""
)

FACTS_KEY_CONFLICTS_SQL = (
    GEO_OVER_LATEST
    + """,
src AS (
  SELECT destination, definition, market, year, month, count(*) AS source_rows FROM backfilled
  WHERE destination IS NOT NULL AND definition IS NOT NULL AND market IS NOT NULL
    AND year IS NOT NULL AND month IS NOT NULL
  GROUP BY destination, definition, market, year, month HAVING count(*) >= 2
),
tgt AS (
  SELECT destination, definition, market, year, month, count(*) AS target_rows FROM facts_history
  GROUP BY destination, definition, market, year, month
)
SELECT s.destination, s.definition, s.market, s.year, s.month, t.target_rows, s.source_rows
FROM src s JOIN tgt t
  ON t.destination = s.destination AND t.definition = s.definition AND t.market = s.market
 AND t.year = s.year AND t.month = s.month
"""
)

RELABEL_STORED_FACTS_SQL = (
    GEO_OVER_LATEST
    + f""",
stored AS ({MERGED_FACTS}),
renames AS (
  SELECT x.list_kind, x.label, max(x.pos) AS pos,
         CASE WHEN x.label NOT IN (SELECT label FROM effective e WHERE e.list_kind = x.list_kind)
               AND count(DISTINCT e.label) = 1 THEN min(e.label) ELSE x.label END AS now
  FROM excluded x JOIN effective e ON e.list_kind = x.list_kind AND e.code = x.code
  GROUP BY x.list_kind, x.label
),
renamed AS (
  SELECT s.*, coalesce(d.now, s.destination) AS new_destination, coalesce(m.now, s.market) AS new_market,
         rank() OVER (
           PARTITION BY coalesce(d.now, s.destination), s.definition, coalesce(m.now, s.market), s.year, s.month
           ORDER BY d.pos DESC NULLS LAST, m.pos DESC NULLS LAST, s.destination DESC, s.market DESC
         ) AS place
  FROM stored s
  LEFT JOIN renames d ON d.list_kind = 'destination' AND d.label = s.destination
  LEFT JOIN renames m ON m.list_kind = 'market' AND m.label = s.market
)
SELECT new_destination AS destination, definition, new_market AS market, year, month, value, date, city_category,
       season, country, latitude, longitude
FROM renamed WHERE place = 1
"""
)
