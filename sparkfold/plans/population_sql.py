"""Reference SQL (DuckDB dialect) for the population outlook and the audit."""

from sparkfold.plans.census_sql import CENSUS_RECORDS_CTE

POPULATION_PROJECTION_SQL = CENSUS_RECORDS_CTE + """
, cells AS (
  SELECT c.fips, s.sex, g.g,
         coalesce(sum(population) FILTER (year = 2006), 0)::DOUBLE AS p06, coalesce(sum(population) FILTER (year = 2011), 0)::DOUBLE AS p11
  FROM (SELECT DISTINCT fips FROM recs WHERE year = 2011) c CROSS JOIN (VALUES ('Female'), ('Male')) s(sex) CROSS JOIN range(0, 90, 5) g(g)
  LEFT JOIN recs r ON r.fips = c.fips AND r.is_male = (s.sex = 'Male') AND greatest(r.age, 0) = g.g
  GROUP BY ALL
),
b AS (
  SELECT *, lag(p06) OVER w AS b06, lag(p11) OVER w AS b11 FROM cells WINDOW w AS (PARTITION BY fips, sex ORDER BY g)
),
later AS (
  SELECT fips, sex, g, p11, CASE
    WHEN g = 0 THEN NULL
    WHEN g = 85 THEN CASE WHEN b06 + p06 = 0 THEN b11 + p11 ELSE (b11 + p11) * p11 / (b06 + p06) END
    WHEN b06 = 0 THEN b11 ELSE b11 * p11 / b06 END AS p16
  FROM b
),
women AS (SELECT fips, sum(p16) AS w16, sum(p11) AS w11 FROM later WHERE sex = 'Female' AND g BETWEEN 15 AND 40 GROUP BY fips)
SELECT fips, sex, CAST(g AS INTEGER) AS age_group, CAST(p11 AS BIGINT) AS population_2011,
       CASE WHEN g > 0 THEN p16 WHEN w11 = 0 THEN 0 ELSE p11 * w16 / w11 END AS population_2016
FROM later JOIN women USING (fips)
"""

COUNTY_MATCH_AUDIT_SQL = CENSUS_RECORDS_CTE + """
, counted AS (
  SELECT fips, count(*) AS n, coalesce(sum(population) FILTER (year = 2011), 0)::BIGINT AS people FROM recs GROUP BY fips
),
listed AS (SELECT fips, count(*) AS n FROM names WHERE fips IS NOT NULL GROUP BY fips),
repairs AS (
  SELECT state_code || county_code AS fips, min(good) AS good FROM (
    SELECT *, repeat('0', greatest(0, 2 - length(state_code))) || state_code || repeat('0', greatest(0, 3 - length(county_code))) || county_code AS good
    FROM county_codes)
  WHERE good IN (SELECT fips FROM counted) AND good NOT IN (SELECT fips FROM listed) GROUP BY ALL
),
both_sides AS (
  SELECT coalesce(c.fips, l.fips) AS fips, c.n AS census, c.people, l.n AS rows_listed FROM counted c FULL JOIN listed l ON c.fips = l.fips
)
SELECT b.fips, CASE WHEN rows_listed IS NULL THEN 'unnamed' WHEN census IS NULL THEN 'unused' WHEN rows_listed > 1 THEN 'repeated' ELSE 'matched' END AS status,
       coalesce(census, 0) AS census_records, coalesce(people, 0) AS population_2011, coalesce(rows_listed, 0) AS lookup_rows,
       CASE WHEN census IS NULL THEN good END AS repaired_fips
FROM both_sides b LEFT JOIN repairs r ON r.fips = b.fips
"""
