"""Reference SQL (DuckDB dialect) for the price queries over the view
``daily_prices``."""

# Parsed bars: d-MMM-yy text of the right shape that is a calendar date.
PRICES_CTE = r"""
WITH p AS (
  SELECT symbol, date,
         CASE WHEN regexp_full_match(date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}')
              THEN TRY_CAST(try_strptime(date, '%d-%b-%y') AS DATE) END AS trade_date,
         open, high, low, close, volume
  FROM daily_prices
),
prices AS (SELECT symbol, trade_date, open, high, low, close, volume FROM p WHERE trade_date IS NOT NULL),
closes AS (
  SELECT symbol, trade_date, max(close) AS close FROM prices
  WHERE close > 0 AND NOT isnan(close) GROUP BY symbol, trade_date
),
rets AS (
  SELECT symbol, trade_date, next_date, ln(next_close) - ln(close) AS log_return FROM (
    SELECT symbol, trade_date, close,
           lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_date,
           lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_close
    FROM closes) WHERE next_date IS NOT NULL
)
"""

PRICE_INGEST_SQL = PRICES_CTE + "SELECT * FROM prices"

PROJECT_COLUMNS_SQL = "SELECT symbol, date, open, close FROM daily_prices"

RENAME_COLUMNS_SQL = """
SELECT symbol AS ticker, date AS day_text, open, high, low, close, volume FROM daily_prices
"""

DERIVE_COLUMNS_SQL = PRICES_CTE + """
SELECT symbol, trade_date, open, close, close - open AS change, high - low AS spread,
       CASE WHEN open IS NULL OR close IS NULL OR isnan(open) OR isnan(close) THEN NULL
            WHEN close > open THEN 'up' WHEN close < open THEN 'down' ELSE 'flat' END AS direction
FROM prices
"""

DIRECTION_FLAGS_SQL = PRICES_CTE + """
SELECT symbol, trade_date,
       CAST(coalesce(NOT isnan(open) AND NOT isnan(close) AND close > open, false) AS INTEGER) AS gained,
       CAST(coalesce(NOT isnan(open) AND NOT isnan(close) AND close < open, false) AS INTEGER) AS lost,
       CAST(coalesce(NOT isnan(open) AND NOT isnan(close) AND close = open, false) AS INTEGER) AS unchanged
FROM prices
"""

PRICE_MATH_SQL = PRICES_CTE + """
, f AS (
  SELECT symbol, trade_date,
         CASE WHEN NOT isnan(open) THEN open END AS o,
         CASE WHEN NOT isnan(close) THEN close END AS c
  FROM prices
)
SELECT symbol, trade_date, c - o AS change, abs(c - o) AS abs_change,
       CASE WHEN c > 0 THEN ln(c) END AS log_close,
       CASE WHEN o <> 0 THEN c / o END AS ratio,
       TRY_CAST(trunc(c) AS BIGINT) AS whole_close
FROM f
"""

PRICE_DATE_PARTS_SQL = PRICES_CTE + """
SELECT symbol, date, trade_date, CAST(day(trade_date) AS INTEGER) AS day,
       CAST(month(trade_date) AS INTEGER) AS month, CAST(year(trade_date) AS INTEGER) AS year,
       suffix(date, '-13') AS ends_13
FROM p
"""

YEARLY_DIRECTION_COUNTS_SQL = PRICES_CTE + """
SELECT symbol,
       count(*) FILTER (WHERE NOT isnan(open) AND NOT isnan(close) AND close > open) AS gained,
       count(*) FILTER (WHERE NOT isnan(open) AND NOT isnan(close) AND close < open) AS lost,
       count(*) FILTER (WHERE NOT isnan(open) AND NOT isnan(close) AND close = open) AS unchanged
FROM prices WHERE year(trade_date) = 2013 GROUP BY symbol
"""

DIRECTION_COUNTS_BY_YEAR_SQL = PRICES_CTE + """
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year,
       count(*) FILTER (WHERE NOT isnan(open) AND NOT isnan(close) AND close > open) AS gained,
       count(*) FILTER (WHERE NOT isnan(open) AND NOT isnan(close) AND close < open) AS lost,
       count(*) FILTER (WHERE NOT isnan(open) AND NOT isnan(close) AND close = open) AS unchanged,
       count(*) AS days
FROM prices GROUP BY symbol, year(trade_date)
"""

SYMBOL_LOG_RETURNS_SQL = PRICES_CTE + "SELECT * FROM rets"

YEARLY_LOG_RETURN_SQL = PRICES_CTE + """
SELECT symbol,
       CASE WHEN count(*) > 1 THEN ln(arg_max(close, trade_date)) - ln(arg_min(close, trade_date)) END
         AS total_log_return,
       count(*) - 1 AS returns
FROM closes WHERE year(trade_date) = 2013 GROUP BY symbol
"""

BIG_MOVE_PAIRS_SQL = PRICES_CTE + """
SELECT a.symbol, a.trade_date AS d1, b.trade_date AS d2, ln(b.close) - ln(a.close) AS move
FROM closes a JOIN closes b
  ON a.symbol = b.symbol AND b.trade_date > a.trade_date AND b.trade_date - a.trade_date <= 7
WHERE abs(ln(b.close) - ln(a.close)) >= 0.1
"""

SYMBOL_DATE_GRID_SQL = PRICES_CTE + """
SELECT s.symbol, d.trade_date,
       EXISTS (SELECT 1 FROM prices q WHERE q.symbol = s.symbol AND q.trade_date = d.trade_date) AS has_row
FROM (SELECT DISTINCT symbol FROM prices) s, (SELECT DISTINCT trade_date FROM prices) d
"""

PRICE_CALENDAR_ORDER_SQL = PRICES_CTE + """
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS position, trade_date, close
FROM prices
"""

# Per symbol and year of the earlier date: count, mean and sample standard
# deviation of daily log returns, annualised with 252 trading days.
SYMBOL_YEARLY_VOLATILITY_SQL = PRICES_CTE + """
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS returns,
       avg(log_return) AS mean_return, stddev_samp(log_return) AS stddev_return,
       stddev_samp(log_return) * sqrt(252) AS annualized_volatility
FROM rets GROUP BY symbol, year(trade_date)
"""

# Per symbol, the longest run of dates whose close rises over the previous
# date's close (earliest run on ties).
LONGEST_UP_STREAKS_SQL = PRICES_CTE + """
, m AS (
  SELECT symbol, trade_date,
         close > lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS up,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS i
  FROM closes
),
r AS (
  SELECT symbol, trade_date, i - row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS run
  FROM m WHERE up
),
g AS (
  SELECT symbol, run, count(*) AS days, min(trade_date) AS first_date, max(trade_date) AS last_date
  FROM r GROUP BY symbol, run
)
SELECT symbol, days, first_date, last_date FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY days DESC, first_date) AS k FROM g)
WHERE k = 1
"""
