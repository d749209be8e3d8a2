"""SQL statements (DuckDB dialect) of the reporting jobs over the stored tables."""

BED_NIGHTS_PER_CAPITA_SQL = """
WITH f AS (SELECT DISTINCT * FROM facts_history),
p AS (SELECT DISTINCT * FROM population_history)
SELECT f.destination, f.definition, f.year, f.month, f.value, p.population,
       CASE WHEN p.population <> 0 THEN f.value / p.population END AS per_capita
FROM f JOIN p
  ON f.destination = p.destination AND f.year = p.year
 AND p.definition = CASE WHEN f.definition LIKE 'N%' THEN 'Bed nights - preferred definition'
                         WHEN f.definition LIKE 'A%' THEN 'Arrivals - preferred definition' END
WHERE f.month IN (13, 99) AND f.market = 'Total foreign and domestic'
"""

YEAR_OVER_YEAR_SQL = """
WITH f AS (SELECT DISTINCT * FROM facts_history),
s AS (
  SELECT destination, definition, market, year, month, CAST(sum(value) AS BIGINT) AS value
  FROM f WHERE month BETWEEN 1 AND 12
  GROUP BY destination, definition, market, year, month
)
SELECT c.destination, c.definition, c.market, c.year, c.month, c.value, p.value AS prev_value,
       CASE WHEN c.value IS NOT NULL AND p.value > 0 THEN c.value / p.value - 1 END AS growth
FROM s c LEFT JOIN s p
  ON c.destination = p.destination AND c.definition = p.definition AND c.market = p.market
 AND c.month = p.month AND p.year = c.year - 1
"""

MARKET_SHARES_SQL = """
WITH f AS (SELECT DISTINCT * FROM facts_history),
s AS (
  SELECT destination, definition, year, month, market, CAST(sum(value) AS BIGINT) AS value
  FROM f WHERE month BETWEEN 1 AND 12
  GROUP BY destination, definition, year, month, market
)
SELECT m.destination, m.definition, m.year, m.month, m.market, m.value, t.value AS total,
       CASE WHEN t.value > 0 THEN m.value / t.value END AS share
FROM s m LEFT JOIN s t
  ON t.market = 'Total foreign and domestic' AND m.destination = t.destination
 AND m.definition = t.definition AND m.year = t.year AND m.month = t.month
WHERE m.market <> 'Total foreign and domestic'
"""

SEASON_TOTALS_SQL = """
WITH f AS (SELECT DISTINCT * FROM facts_history)
SELECT destination, definition, market, year, season, CAST(sum(value) AS BIGINT) AS value,
       count(DISTINCT month) AS months
FROM f
WHERE month BETWEEN 1 AND 12 AND season IN ('Winter', 'Spring', 'Summer', 'Fall')
GROUP BY destination, definition, market, year, season
"""

TIER_COUNTS_SQL = """
SELECT year, definition, city_category, count(DISTINCT destination) AS destinations
FROM facts_history GROUP BY year, definition, city_category
"""

TIER_CHANGES_SQL = """
WITH tiers AS (
  SELECT destination, definition, year,
         CASE WHEN bool_or(city_category = 'Premier League City') THEN 'Premier League City'
              ELSE 'Second Division City' END AS city_category
  FROM facts_history GROUP BY destination, definition, year
)
SELECT * FROM (
  SELECT destination, definition, year,
         lag(city_category) OVER (PARTITION BY destination, definition ORDER BY year)
           AS previous_category,
         city_category
  FROM tiers
)
WHERE city_category <> previous_category
"""

SEASONAL_SHARES_SQL = """
WITH f AS (SELECT DISTINCT * FROM facts_history WHERE market = 'Total foreign and domestic'),
s AS (
  SELECT destination, definition, year, season, CAST(sum(value) AS BIGINT) AS value FROM f
  WHERE month BETWEEN 1 AND 12 AND season IN ('Winter', 'Spring', 'Summer', 'Fall')
  GROUP BY destination, definition, year, season
),
y AS (
  SELECT destination, definition, year, CAST(sum(value) AS BIGINT) AS full_year FROM f
  WHERE month = 99 GROUP BY destination, definition, year
)
SELECT s.destination, s.definition, s.year, s.season, s.value, y.full_year,
       CASE WHEN y.full_year > 0 THEN s.value / y.full_year END AS share
FROM s JOIN y USING (destination, definition, year)
"""

POPULATION_GROWTH_SQL = """
WITH p AS (
  SELECT destination, definition, year, max(population) AS population
  FROM (SELECT DISTINCT * FROM population_history)
  GROUP BY destination, definition, year
)
SELECT c.destination, c.definition, c.year, c.population, q.population AS prev_population,
       CASE WHEN c.population IS NOT NULL AND q.population > 0
            THEN c.population / q.population - 1 END AS growth
FROM p c LEFT JOIN p q
  ON q.destination = c.destination AND q.definition = c.definition AND q.year = c.year - 1
"""

POPULATION_AS_OF_SQL = """
WITH f AS (
  SELECT destination, definition, year,
         coalesce(max(value) FILTER (month = 99), max(value) FILTER (month = 13)) AS value,
         CASE WHEN definition LIKE 'N%' THEN 'Bed nights - preferred definition'
              WHEN definition LIKE 'A%' THEN 'Arrivals - preferred definition' END AS label
  FROM facts_history
  WHERE month IN (13, 99) AND market = 'Total foreign and domestic'
  GROUP BY destination, definition, year
), p AS (
  SELECT destination, definition AS label, year, max(population) AS population
  FROM population_history
  WHERE population IS NOT NULL
  GROUP BY ALL
)
SELECT f.destination, f.definition, f.year, f.value, p.population, p.year AS population_year,
       CASE WHEN p.population <> 0 THEN f.value / p.population END AS per_capita
FROM f ASOF LEFT JOIN p
  ON f.destination = p.destination AND f.label = p.label AND f.year >= p.year
"""

DESTINATION_RANKING_SQL = """
WITH f AS (
  SELECT year, definition, destination,
         coalesce(max(value) FILTER (month = 99), max(value) FILTER (month = 13)) AS value
  FROM facts_history
  WHERE market = 'Total foreign and domestic' AND definition LIKE 'N%' AND month IN (13, 99)
    AND value IS NOT NULL
  GROUP BY year, definition, destination
),
r AS (
  SELECT f.*, (SELECT count(*) FROM f g WHERE g.year = f.year AND g.definition = f.definition
               AND g.value > f.value) + 1 AS rank
  FROM f
)
SELECT r.year, r.definition, r.rank, r.destination, r.value, p.rank AS previous_rank,
       p.rank - r.rank AS rank_change
FROM r LEFT JOIN r p
  ON p.year = r.year - 1 AND p.definition = r.definition AND p.destination = r.destination
WHERE r.rank <= 10
"""

FULL_YEAR_ESTIMATES_SQL = """
WITH m AS (
  SELECT destination, definition, market, year, month, CAST(sum(value) AS BIGINT) AS value
  FROM (SELECT DISTINCT * FROM facts_history) WHERE month BETWEEN 1 AND 12 AND value IS NOT NULL
  GROUP BY ALL
),
s AS (
  SELECT destination, definition, market, year, count(*) AS months, max(month) AS last,
         CAST(sum(value) AS BIGINT) AS to_date
  FROM m GROUP BY ALL
),
e AS (
  SELECT s.destination, s.definition, s.market, s.year, s.months, s.to_date,
         CAST(s.to_date AS DOUBLE) * CAST(p.to_date AS DOUBLE) / nullif((
           SELECT sum(m.value) FROM m WHERE m.destination = s.destination
             AND m.definition = s.definition AND m.market = s.market AND m.year = s.year - 1
             AND m.month <= s.months), 0) AS estimate
  FROM s JOIN s p ON p.destination = s.destination AND p.definition = s.definition
    AND p.market = s.market AND p.year = s.year - 1 AND p.months = 12
  WHERE s.months = s.last AND s.months < 12
)
SELECT e.*, CASE WHEN t.estimate >= 2000000 THEN 'Premier League City'
                 WHEN t.estimate < 2000000 THEN 'Second Division City' END AS expected_category
FROM e LEFT JOIN e t ON t.destination = e.destination AND t.definition = e.definition
  AND t.year = e.year AND t.market = 'Total foreign and domestic'
"""

COUNTRY_ROLLUP_SQL = """
WITH f AS (
  SELECT left(definition, 1) AS measure, year, market, destination,
         coalesce(max(value) FILTER (month = 99), max(value) FILTER (month = 13)) AS value
  FROM facts_history
  WHERE month IN (13, 99) AND value IS NOT NULL AND left(definition, 1) IN ('N', 'A')
  GROUP BY ALL
),
c AS (SELECT destination, max(country) AS country FROM facts_history GROUP BY destination),
d AS (SELECT * FROM f JOIN c USING (destination))
SELECT 'destination' AS level, measure, year, market, country, destination, value, 1 AS destinations FROM d
UNION ALL
SELECT 'country', measure, year, market, country, NULL, CAST(sum(value) AS BIGINT), count(*) FROM d GROUP BY ALL
UNION ALL
SELECT 'all', measure, year, market, NULL, NULL, CAST(sum(value) AS BIGINT), count(*) FROM d GROUP BY ALL
"""

AVERAGE_STAY_SQL = """
WITH f AS (
  SELECT destination, definition, market, year, month, max(value) AS value FROM facts_history
  WHERE month BETWEEN 1 AND 12 AND value IS NOT NULL GROUP BY ALL
),
m AS (
  SELECT n.destination, n.definition[2:] AS scope, n.market, n.year, n.month, n.value AS nights, a.value AS arrivals
  FROM f n JOIN f a ON a.definition = 'A' || n.definition[2:] AND a.destination = n.destination
   AND a.market = n.market AND a.year = n.year AND a.month = n.month
  WHERE n.definition LIKE 'N%' AND a.value > 0
),
c AS (
  SELECT t.destination, t.scope, t.market, t.year,
         sum(t.nights) / sum(t.arrivals) - sum(p.nights) / sum(p.arrivals) AS change
  FROM m t JOIN m p ON p.destination = t.destination AND p.scope = t.scope AND p.market = t.market
   AND p.year = t.year - 1 AND p.month = t.month
  GROUP BY ALL
)
SELECT m.destination, m.scope, m.market, m.year, count(*) AS months, CAST(sum(nights) AS BIGINT) AS bed_nights,
       CAST(sum(arrivals) AS BIGINT) AS arrivals, sum(nights) / sum(arrivals) AS average_stay, any_value(change) AS change
FROM m LEFT JOIN c ON c.destination = m.destination AND c.scope = m.scope AND c.market = m.market AND c.year = m.year
GROUP BY m.destination, m.scope, m.market, m.year
"""

NEARBY_DESTINATIONS_SQL = """
WITH y AS (
  SELECT year, definition, destination,
         coalesce(max(value) FILTER (month = 99), max(value) FILTER (month = 13)) AS value
  FROM facts_history
  WHERE market = 'Total foreign and domestic' AND definition LIKE 'N%' AND month IN (13, 99)
  GROUP BY ALL
),
l AS (
  SELECT destination, radians(max(latitude) FILTER (latitude BETWEEN -90 AND 90)) AS lat,
         radians(max(longitude) FILTER (longitude BETWEEN -180 AND 180)) AS lon
  FROM facts_history GROUP BY destination
),
r AS (
  SELECT y.*, p.value AS before, lat, lon
  FROM y JOIN y p ON p.destination = y.destination AND p.definition = y.definition AND p.year = y.year - 1
  JOIN l ON l.destination = y.destination
  WHERE y.value > 0 AND p.value > 0 AND lat IS NOT NULL AND lon IS NOT NULL
)
SELECT r.destination, r.definition, r.year, r.value / r.before - 1 AS growth, count(DISTINCT o.destination) AS neighbours,
       sum(o.value) / sum(o.before) - 1 AS nearby_growth,
       r.value / r.before - 1 - (sum(o.value) / sum(o.before) - 1) AS difference
FROM r LEFT JOIN r o ON o.year = r.year AND o.destination <> r.destination
 AND 6371 * acos(least(1, sin(r.lat) * sin(o.lat) + cos(r.lat) * cos(o.lat) * cos(r.lon - o.lon))) <= 100
GROUP BY r.destination, r.definition, r.year, r.value, r.before
"""
