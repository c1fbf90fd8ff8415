"""Reference SQL (DuckDB dialect) for the allocation queries over the view
``allocation_lines``."""

# Fully numeric tab-separated lines, fields trimmed of spaces.
VECTORS_CTE = r"""
WITH f AS (
  SELECT line, list_transform(string_split(line, chr(9)), lambda x: trim(x)) AS fs FROM allocation_lines
),
v AS (
  SELECT line, list_transform(fs, lambda x: CAST(x AS DOUBLE)) AS vector, CAST(len(fs) AS INTEGER) AS size
  FROM f
  WHERE line <> '' AND list_bool_and(list_transform(fs, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
),
k AS (SELECT vector[1] AS k1, vector[2] AS k2, vector[3] AS k3, vector[4] AS k4 FROM v WHERE size = 4),
r AS (
  SELECT k1, k2, k3, k4,
         (0.448::DOUBLE * k1 + 0.177::DOUBLE * k2 + 0.0::DOUBLE * k3 + 0.017::DOUBLE * k4) * k1
       + (0.177::DOUBLE * k1 + 0.393::DOUBLE * k2 + 0.177::DOUBLE * k3 + 0.237::DOUBLE * k4) * k2
       + (0.0::DOUBLE * k1 + 0.177::DOUBLE * k2 + 0.237::DOUBLE * k3 + 0.06::DOUBLE * k4) * k3
       + (0.017::DOUBLE * k1 + 0.237::DOUBLE * k2 + 0.06::DOUBLE * k3 + 0.19::DOUBLE * k4) * k4 AS risk
  FROM k
)
"""

ALLOCATION_INGEST_SQL = VECTORS_CTE + "SELECT line, vector, size FROM v"

ALLOCATION_RISK_SQL = VECTORS_CTE + "SELECT * FROM r"

ROW_PREDICATES_SQL = VECTORS_CTE + """
SELECT k1, k2, k3, k4,
       k1 <> k2 AND k1 <> k3 AND k1 <> k4 AND k2 <> k3 AND k2 <> k4 AND k3 <> k4 AS all_distinct,
       k1 <> 0 AND k2 <> 0 AND k3 <> 0 AND k4 <> 0 AS all_nonzero
FROM k
"""

RANK_ALLOCATIONS_BY_RISK_SQL = VECTORS_CTE + """
SELECT row_number() OVER (ORDER BY risk, k1, k2, k3, k4) AS rank, k1, k2, k3, k4, risk FROM r
"""

LOWEST_RISK_ALLOCATIONS_SQL = VECTORS_CTE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY risk, k1, k2, k3, k4) AS rank, k1, k2, k3, k4, risk FROM r)
WHERE rank <= 10
"""

# Submitted vectors scored with the sample covariance of the daily log
# returns of QZX, VRB, KLO and MYT (one close per symbol and date).
ALLOCATION_RETURN_RISK_SQL = VECTORS_CTE + r""",
bars AS (
  SELECT symbol,
         CASE WHEN regexp_full_match(date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}')
              THEN TRY_CAST(try_strptime(date, '%d-%b-%y') AS DATE) END AS trade_date, close
  FROM daily_prices WHERE symbol IN ('QZX', 'VRB', 'KLO', 'MYT')
),
cl AS (
  SELECT symbol, trade_date, max(close) AS close FROM bars
  WHERE trade_date IS NOT NULL AND close > 0 AND NOT isnan(close) GROUP BY symbol, trade_date
),
rt AS (
  SELECT symbol, trade_date,
         ln(lead(close) OVER (PARTITION BY symbol ORDER BY trade_date)) - ln(close) AS lr
  FROM cl
),
wide AS (
  SELECT trade_date,
         max(lr) FILTER (WHERE symbol = 'QZX') AS a, max(lr) FILTER (WHERE symbol = 'VRB') AS b,
         max(lr) FILTER (WHERE symbol = 'KLO') AS c, max(lr) FILTER (WHERE symbol = 'MYT') AS d
  FROM rt WHERE lr IS NOT NULL GROUP BY trade_date
),
s AS (
  SELECT covar_samp(a, a) AS aa, covar_samp(a, b) AS ab, covar_samp(a, c) AS ac, covar_samp(a, d) AS ad,
         covar_samp(b, b) AS bb, covar_samp(b, c) AS bc, covar_samp(b, d) AS bd,
         covar_samp(c, c) AS cc, covar_samp(c, d) AS cd, covar_samp(d, d) AS dd
  FROM wide
)
SELECT k1, k2, k3, k4,
       (aa * k1 + ab * k2 + ac * k3 + ad * k4) * k1 + (ab * k1 + bb * k2 + bc * k3 + bd * k4) * k2
     + (ac * k1 + bc * k2 + cc * k3 + cd * k4) * k3 + (ad * k1 + bd * k2 + cd * k3 + dd * k4) * k4 AS risk
FROM k, s
"""
