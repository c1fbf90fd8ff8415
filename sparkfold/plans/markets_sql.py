"""Reference SQL (DuckDB dialect) for the market jobs over ``daily_prices``."""

from sparkfold.plans.prices_sql import PRICES_CTE

# One close per symbol and market date, the last known one on untraded dates.
HISTORY_CTE = PRICES_CTE + """
, traded AS (
  SELECT symbol, trade_date, min(close) AS close FROM prices WHERE close > 0 AND isfinite(close)
  GROUP BY symbol, trade_date HAVING min(close) = max(close)
),
market AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day FROM (SELECT DISTINCT trade_date FROM traded)),
span AS (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM traded GROUP BY symbol),
grid AS (
  SELECT s.symbol, m.trade_date, m.day, t.close AS own, CASE WHEN t.close IS NOT NULL THEN m.day END AS own_day
  FROM span s JOIN market m ON m.trade_date BETWEEN s.first_date AND s.last_date
  LEFT JOIN traded t ON t.symbol = s.symbol AND t.trade_date = m.trade_date
),
history AS (
  SELECT symbol, trade_date, day, last_value(own IGNORE NULLS) OVER w AS close, own IS NOT NULL AS traded,
         CAST(day - max(own_day) OVER w AS INTEGER) AS idle_days
  FROM grid WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS UNBOUNDED PRECEDING)
)
"""

PRICE_HISTORY_SQL = HISTORY_CTE + "SELECT symbol, trade_date, close, traded, idle_days FROM history"

BENCHMARK_CO_MOVEMENT_SQL = PRICES_CTE + """
, moves AS (
  SELECT symbol, trade_date, min(open) AS o, min(close) AS c FROM prices
  WHERE year(trade_date) BETWEEN 2008 AND 2013 AND open > 0 AND isfinite(open) AND close > 0 AND isfinite(close)
  GROUP BY symbol, trade_date HAVING min(open) = max(open) AND min(close) = max(close)
),
pairs AS (
  SELECT a.symbol, b.symbol AS benchmark, a.c > a.o AND b.c > b.o AS gained, a.c < a.o AND b.c < b.o AS lost,
         ln(a.c) - ln(a.o) AS x, ln(b.c) - ln(b.o) AS y
  FROM moves a JOIN moves b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol AND b.symbol IN ('QZX', 'VRB', 'KLO')
),
compared AS (
  SELECT symbol, benchmark, count(*) AS days, count_if(gained)::BIGINT AS both_gained, count_if(lost)::BIGINT AS both_lost,
         CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
  FROM pairs GROUP BY symbol, benchmark
)
SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC NULLS LAST, benchmark) AS INTEGER) AS closeness FROM compared
"""
