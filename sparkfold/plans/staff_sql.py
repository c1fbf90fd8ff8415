"""Reference SQL (DuckDB dialect) for the staff and dashboard queries over
the views ``staff_lines`` and ``dashboards``."""

# Space-separated tokens: name, an integer age and a decimal income.
STAFF_CTE = r"""
WITH t AS (
  SELECT line, list_filter(string_split(line, ' '), lambda x: x <> '') AS tk FROM staff_lines
),
recs AS (
  SELECT tk[1] AS name, CAST(tk[2] AS INTEGER) AS age, CAST(tk[3] AS DOUBLE) AS income
  FROM t
  WHERE len(tk) >= 3
    AND regexp_full_match(tk[2], '[+-]?[0-9]+') AND TRY_CAST(tk[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(tk[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
)
"""

STAFF_INGEST_SQL = STAFF_CTE + "SELECT * FROM recs"

STAFF_INCOME_SCRIPT_SQL = STAFF_CTE + """
SELECT name, income * 1.1::DOUBLE + (age - 20) * 100.0::DOUBLE AS newincome
FROM recs WHERE age > 20 AND age < 27
"""

MAP_TO_SQL = STAFF_CTE + """
SELECT name, name || ' ' || CAST(age AS VARCHAR) AS label, income / 12.0::DOUBLE AS monthly FROM recs
"""

TEAM_DASHBOARD_COUNTS_SQL = "SELECT team, count(*) AS size FROM dashboards GROUP BY team"

TSV_ROUND_TRIP_SQL = "SELECT nullif(name, '') AS name, nullif(team, '') AS team FROM dashboards"
