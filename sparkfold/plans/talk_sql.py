"""Reference SQL (DuckDB dialect) for the jobs about talk of tickers."""

from sparkfold.plans.markets_sql import HISTORY_CTE
from sparkfold.plans.messages_sql import MESSAGES_CTE

# The written time of a message whose weekday fits its date.
TIMED_CTE = MESSAGES_CTE + r"""
, timed AS (
  SELECT *, CASE WHEN strftime(stamp, '%a') = upper(tx[1]) || lower(tx[2:3]) THEN stamp END AS written FROM (
    SELECT *, CASE WHEN regexp_full_match(tx, '[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
                   THEN try_strptime(substr(tx, 5), '%b %d %H:%M:%S +0000 %Y') END AS stamp
    FROM (SELECT *, regexp_replace(created_at, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS tx FROM msgs))
)
"""

MENTION_BURSTS_SQL = TIMED_CTE.replace("tweet_lines", "tweet_archive_lines") + """
, daily AS (
  SELECT substr(ticker, 2) AS symbol, CAST(written AS DATE) AS day, count(DISTINCT id) AS mentions
  FROM timed WHERE written IS NOT NULL AND ticker IS NOT NULL GROUP BY ALL
),
measured AS (
  SELECT a.symbol, a.day, a.mentions, coalesce(sum(b.mentions), 0) AS before
  FROM daily a LEFT JOIN daily b ON a.symbol = b.symbol AND b.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY ALL
)
SELECT symbol, day AS burst_day, mentions, before / 28.0::DOUBLE AS baseline FROM measured
WHERE mentions >= 5 AND 28 * mentions >= 3 * before AND day >= (SELECT min(CAST(written AS DATE)) FROM timed) + 28
"""

MENTION_EVENT_STUDY_SQL = HISTORY_CTE + f"""
, r AS (
  SELECT symbol, day, ln(close) - ln(lag(close) OVER (PARTITION BY symbol ORDER BY day)) AS x FROM history
),
abnormal AS (SELECT symbol, day, x - avg(x) OVER (PARTITION BY day) AS x FROM r WHERE x IS NOT NULL),
bursts AS ({MENTION_BURSTS_SQL}),
events AS (
  SELECT DISTINCT symbol, (SELECT min(day) FROM market WHERE trade_date >= burst_day) AS day_0 FROM bursts
),
seen AS (
  SELECT a.day - e.day_0 AS "offset", a.x, count(*) OVER (PARTITION BY e.symbol, e.day_0) AS n
  FROM events e JOIN abnormal a ON a.symbol = e.symbol AND a.day BETWEEN e.day_0 - 5 AND e.day_0 + 5
),
means AS (SELECT "offset", count(*) AS n, avg(x) AS m, stddev_samp(x) AS s FROM seen WHERE n = 11 GROUP BY "offset")
SELECT CAST(o.i AS INTEGER) AS "offset", coalesce(n, 0) AS events, m AS mean_return, sum(m) OVER (ORDER BY o.i) AS cumulative_return,
       CASE WHEN s > 0 THEN m * sqrt(n) / s END AS t_value
FROM range(-5, 6) o(i) LEFT JOIN means ON "offset" = o.i
"""

MESSAGE_CAMPAIGNS_SQL = TIMED_CTE + r"""
, w AS (
  SELECT *, [CASE WHEN contains(t, '$') THEN '$' WHEN contains(t, '/') THEN '/' ELSE t END FOR t IN tk] AS ws,
         list_filter(tk, lambda t: regexp_full_match(t, '\$[A-Z]{1,5}')) AS tags
  FROM (SELECT *, list_filter(regexp_split_to_array(upper(tweet), '[ \t\r\n\f\v]+'), lambda t: t <> '') AS tk FROM timed)
),
t AS (SELECT *, array_to_string(ws, ' ') AS template FROM w WHERE len(list_filter(ws, lambda x: x NOT IN ('$', '/'))) >= 3),
named AS (SELECT template, count(DISTINCT tag) AS tickers FROM (SELECT template, unnest(tags) AS tag FROM t) GROUP BY template)
SELECT template, count(DISTINCT id) AS messages, count(DISTINCT nullif(user_id, '')) AS users, any_value(tickers) AS tickers,
       min(written) AS first_at, max(written) AS last_at
FROM t JOIN named USING (template) WHERE tickers >= 2 GROUP BY template HAVING count(DISTINCT id) >= 10
"""

TRENDING_TICKERS_SQL = TIMED_CTE + """
, n AS (
  SELECT date_trunc('hour', written) AS hour, ticker, count(DISTINCT id) AS messages
  FROM timed WHERE written IS NOT NULL AND ticker IS NOT NULL GROUP BY ALL
)
SELECT hour, CAST(place AS INTEGER) AS place, ticker, messages
FROM (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY messages DESC, ticker) AS place FROM n) WHERE place <= 10
"""
