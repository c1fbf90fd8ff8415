"""Reference SQL (DuckDB dialect) for the census queries, over the tables
``census_lines`` and ``county_codes`` registered as views. Tests compare each
Spark query with the statement of the same name."""

# Valid decoded records: 26+ characters with digits at the numeric positions.
CENSUS_RECORDS_CTE = """
WITH recs AS (
  SELECT file,
         CAST(substr(line, 1, 4) AS INTEGER) AS year,
         substr(line, 5, 2) AS state,
         substr(line, 7, 5) AS fips,
         substr(line, 14, 1) = '1' AS is_white,
         substr(line, 14, 1) = '2' AS is_black,
         substr(line, 15, 1) = '1' AS is_hispanic,
         substr(line, 16, 1) = '1' AS is_male,
         5 * (CAST(substr(line, 17, 2) AS INTEGER) - 1) AS age,
         CAST(substr(line, 19, 8) AS INTEGER) AS population
  FROM census_lines
  WHERE length(line) >= 26
    AND regexp_full_match(substr(line, 1, 26), '(?s)[0-9]{4}.{9}[0-9]{13}')
),
names AS (
  SELECT state, county, state_code || county_code AS fips FROM county_codes
),
tot AS (
  SELECT fips, year, CAST(sum(population) AS BIGINT) AS population FROM recs GROUP BY fips, year
)
"""

CENSUS_INGEST_SQL = CENSUS_RECORDS_CTE + "SELECT * FROM recs"

CENSUS_QUALITY_REPORT_SQL = """
SELECT file, reason, count(*) AS lines FROM (
  SELECT file,
         CASE WHEN length(line) = 0 THEN 'empty'
              WHEN length(line) < 26 THEN 'short'
              WHEN NOT regexp_full_match(substr(line, 1, 26), '(?s)[0-9]{4}.{9}[0-9]{13}') THEN 'not_digits'
         END AS reason
  FROM census_lines) WHERE reason IS NOT NULL GROUP BY file, reason
"""

COUNTY_LOOKUP_INGEST_SQL = "SELECT state, county, state_code || county_code AS fips FROM county_codes"

READ_CENSUS_FILES_SQL = "SELECT file, line FROM census_lines"

COUNTY_YEAR_TOTALS_SQL = CENSUS_RECORDS_CTE + """
SELECT fips, year, CAST(sum(population) AS BIGINT) AS population, count(*) AS records
FROM recs GROUP BY fips, year
"""

STATE_YEAR_TOTALS_SQL = CENSUS_RECORDS_CTE + """
SELECT state, year, CAST(sum(population) AS BIGINT) AS population, count(DISTINCT fips) AS counties
FROM recs GROUP BY state, year
"""

CENSUS_GLOBAL_TOTALS_SQL = CENSUS_RECORDS_CTE + """
SELECT CAST(sum(population) AS BIGINT) AS population,
       CAST(sum(population) FILTER (WHERE is_male) AS BIGINT) AS male,
       CAST(sum(population) FILTER (WHERE NOT is_male) AS BIGINT) AS female,
       count(*) AS records
FROM recs
"""

SORTED_COUNTY_TOTALS_SQL = CENSUS_RECORDS_CTE + """
SELECT fips, year, population, records,
       row_number() OVER (ORDER BY population, fips, year) AS position
FROM (SELECT fips, year, CAST(sum(population) AS BIGINT) AS population, count(*) AS records
      FROM recs GROUP BY fips, year)
"""

COUNTY_YEARLY_SERIES_SQL = CENSUS_RECORDS_CTE + """
SELECT fips,
       list(year ORDER BY year) AS years,
       list(population ORDER BY year) AS totals,
       arg_max(year, population * 10000 - year) AS peak_year,
       max(population) AS peak
FROM tot GROUP BY fips
"""

POPULATION_SUBTOTALS_SQL = CENSUS_RECORDS_CTE + """
SELECT year, sex, population FROM (
  SELECT year, CASE WHEN is_male THEN 'Male' ELSE 'Female' END AS sex,
         CAST(sum(population) AS BIGINT) AS population
  FROM recs GROUP BY 1, 2
  UNION ALL
  SELECT year, 'ALL', CAST(sum(population) AS BIGINT) FROM recs GROUP BY 1)
ORDER BY year, sex
"""

COUNTY_GROWTH_SQL = CENSUS_RECORDS_CTE + """,
g AS (
  SELECT fips,
         arg_min(population, year) FILTER (WHERE year >= 1969 AND year < 2011 AND population <> 0) AS base,
         max(population) FILTER (WHERE year = 2011) AS last
  FROM tot GROUP BY fips
)
SELECT n.state, n.county, g.fips,
       CASE WHEN base IS NULL OR last IS NULL THEN NULL ELSE (last - base) / base::DOUBLE END AS growth
FROM g JOIN names n ON n.fips = g.fips
ORDER BY growth NULLS FIRST, state, county, fips
"""

# County endpoint growth per (state code, county code), summarised per state.
COUNTY_GROWTH_BY_STATE_SQL = CENSUS_RECORDS_CTE + """,
st AS (
  SELECT state, fips, year, CAST(sum(population) AS BIGINT) AS population FROM recs GROUP BY state, fips, year
),
e AS (
  SELECT state, fips,
         arg_min(population, year) FILTER (WHERE year >= 1969 AND year < 2011 AND population <> 0) AS base,
         max(population) FILTER (WHERE year = 2011) AS final
  FROM st GROUP BY state, fips
),
c AS (
  SELECT state, base, final, (final - base) / base::DOUBLE AS growth
  FROM e WHERE base IS NOT NULL AND final IS NOT NULL
)
SELECT state, count(*) AS counties,
       count(*) FILTER (WHERE growth < 0) AS shrinking,
       count(*) FILTER (WHERE growth > 0) AS growing,
       min(growth) AS min_growth, max(growth) AS max_growth, avg(growth) AS mean_growth,
       CAST(sum(base) AS BIGINT) AS base, CAST(sum(final) AS BIGINT) AS final,
       (sum(final) - sum(base)) / sum(base)::DOUBLE AS weighted_growth
FROM c GROUP BY state
"""

# The county growth summary rules applied to state-code yearly totals.
STATE_GROWTH_SUMMARY_SQL = CENSUS_RECORDS_CTE + """,
st AS (SELECT state, year, CAST(sum(population) AS BIGINT) AS population FROM recs GROUP BY state, year),
w AS (
  SELECT state, year, population, lag(population) OVER (PARTITION BY state ORDER BY year) AS prev FROM st
),
l AS (
  SELECT *, max(CASE WHEN prev IS NULL OR year = 1969 OR prev = 0 THEN year END)
              OVER (PARTITION BY state) AS last_restart
  FROM w
),
rates AS (SELECT state, (population - prev) / prev::DOUBLE AS rate FROM l WHERE year > last_restart)
SELECT s.state, CAST(count(*) FILTER (WHERE rate > 0) AS BIGINT) AS upyears,
       avg(rate) FILTER (WHERE rate <> 0) AS avg
FROM (SELECT DISTINCT state FROM st) s LEFT JOIN rates r ON r.state = s.state
GROUP BY s.state
"""

POPULATION_AGE_PROFILE_SQL = CENSUS_RECORDS_CTE + """
SELECT year, age, sex, population,
       CASE WHEN sum(population) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE population / (sum(population) OVER (PARTITION BY year))::DOUBLE END AS share
FROM (
  SELECT year, age, CASE WHEN is_male THEN 'Male' ELSE 'Female' END AS sex,
         CAST(sum(population) AS BIGINT) AS population
  FROM recs GROUP BY 1, 2, 3)
"""

STATE_SEX_RATIO_SQL = CENSUS_RECORDS_CTE + """
SELECT state, males, females, counties,
       CASE WHEN females = 0 OR males IS NULL OR females IS NULL THEN NULL
            ELSE males / females::DOUBLE END AS sexratio
FROM (
  SELECT state,
         CAST(sum(population) FILTER (WHERE is_male) AS BIGINT) AS males,
         CAST(sum(population) FILTER (WHERE NOT is_male) AS BIGINT) AS females,
         count(DISTINCT fips) AS counties
  FROM recs WHERE year = 2011 AND age BETWEEN 20 AND 40 GROUP BY state)
"""


def _period_rates(base: int) -> str:
    return f"""
w AS (
  SELECT fips, year, population,
         lag(population) OVER (PARTITION BY fips ORDER BY year) AS prev
  FROM tot
),
m AS (
  SELECT *, prev IS NULL OR year = {base} OR prev = 0 AS restart FROM w
),
l AS (
  SELECT *, max(CASE WHEN restart THEN year END) OVER (PARTITION BY fips) AS last_restart FROM m
),
rates AS (
  SELECT fips, year, (population - prev) / prev::DOUBLE AS rate FROM l WHERE year > last_restart
)
"""


COUNTY_PERIOD_GROWTH_SQL = CENSUS_RECORDS_CTE + "," + _period_rates(1969) + "SELECT * FROM rates"


def _summary_sql(base: int) -> str:
    return CENSUS_RECORDS_CTE + "," + _period_rates(base) + """,
counties AS (SELECT DISTINCT fips FROM recs),
s AS (
  SELECT c.fips, count(r.rate) FILTER (WHERE r.rate > 0) AS upyears,
         avg(r.rate) FILTER (WHERE r.rate <> 0) AS avg
  FROM counties c LEFT JOIN rates r ON r.fips = c.fips GROUP BY c.fips
)
SELECT n.state, n.county, s.fips, s.upyears, s.avg
FROM s JOIN names n ON n.fips = s.fips
ORDER BY upyears, avg NULLS FIRST, state, county, fips
"""


GROWTH_SUMMARY_1969_SQL = _summary_sql(1969)
GROWTH_SUMMARY_2001_SQL = _summary_sql(2001)

COUNTY_SEX_RATIO_SQL = CENSUS_RECORDS_CTE + """,
c AS (
  SELECT fips,
         sum(population) FILTER (WHERE is_male) AS males,
         sum(population) FILTER (WHERE NOT is_male) AS females
  FROM recs WHERE year = 2011 AND age BETWEEN 20 AND 40 GROUP BY fips
)
SELECT CASE WHEN females IS NULL OR males IS NULL OR females = 0 THEN NULL
            ELSE males / females::DOUBLE END AS sexratio,
       n.state, n.county, c.fips
FROM c JOIN names n ON n.fips = c.fips
ORDER BY sexratio NULLS FIRST, state, county, fips
"""


def _share_sql(flag: str) -> str:
    return CENSUS_RECORDS_CTE + f""",
c AS (
  SELECT fips, sum(population) FILTER (WHERE {flag}) AS member,
         count(*) FILTER (WHERE {flag}) AS member_rows,
         CAST(sum(population) AS BIGINT) AS population
  FROM recs WHERE year = 2011 AND age BETWEEN 20 AND 40 GROUP BY fips
)
SELECT CASE WHEN population = 0 THEN NULL ELSE member / population::DOUBLE END AS raceratio,
       c.population, n.state, n.county, c.fips
FROM c JOIN names n ON n.fips = c.fips
WHERE member_rows > 0
ORDER BY raceratio NULLS FIRST, population, state, county, fips
"""


COUNTY_WHITE_SHARE_SQL = _share_sql("is_white")
COUNTY_BLACK_SHARE_SQL = _share_sql("is_black")

LOOKUP_JOIN_SQL = CENSUS_RECORDS_CTE + """
SELECT t.fips, n.state, n.county, t.population
FROM tot t JOIN names n ON n.fips = t.fips WHERE t.year = 2011
"""

DROP_COLUMNS_SQL = CENSUS_RECORDS_CTE + """
SELECT file, year, state, fips, is_male, age, population FROM recs
"""

FILTER_ROWS_SQL = CENSUS_RECORDS_CTE + """
SELECT * FROM recs
WHERE year BETWEEN 2001 AND 2011 AND is_male AND population > 0 AND suffix(fips, '001')
"""

LINE_TEXT_FUNCTIONS_SQL = """
SELECT file, line,
       CAST(length(line) AS INTEGER) AS length,
       CAST(length(trim(line, ' ' || chr(9) || chr(13) || chr(10))) AS INTEGER) AS trimmed_length,
       substr(line, 1, 4) AS year_text,
       substr(line, 7, 5) AS fips_text,
       regexp_full_match(trim(line, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]+') AS all_digits,
       CASE WHEN length(line) >= 30 THEN line ELSE repeat(' ', 30 - length(line)) || line END AS padded,
       file || ':' || substr(line, 1, 4) AS tag
FROM census_lines
"""
