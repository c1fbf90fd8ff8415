"""Reference SQL (DuckDB dialect) for the message queries over the view
``tweet_lines`` (and ``daily_prices`` for the join with returns)."""

from sparkfold.plans.prices_sql import PRICES_CTE

# Parsed messages: trailing tabs dropped, four fields, a non-zero 64-bit id,
# and the first whole-token cashtag of the upper-cased text.
MESSAGES_CTE = r"""
WITH f AS (
  SELECT file, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS fs FROM tweet_lines
),
c AS (
  SELECT file, line, fs,
         CASE WHEN len(fs) < 4 THEN 'few_fields'
              WHEN NOT regexp_full_match(fs[1], '[+-]?[0-9]+') OR TRY_CAST(fs[1] AS BIGINT) IS NULL THEN 'bad_id'
              WHEN TRY_CAST(fs[1] AS BIGINT) = 0 THEN 'zero_id' END AS reason
  FROM f
),
msgs AS (
  SELECT file, CAST(fs[1] AS BIGINT) AS id, fs[2] AS user_id, fs[3] AS tweet, fs[4] AS created_at,
         list_filter(regexp_split_to_array(upper(fs[3]), '[ \t\r\n\f\v]+'),
                     lambda t: regexp_full_match(t, '\$[A-Z]{1,5}'))[1] AS ticker
  FROM c WHERE reason IS NULL
),
toks AS (
  SELECT id, tweet,
         list_filter(regexp_split_to_array(tweet, '[ \t\r\n\f\v]+'), lambda t: t <> '') AS tk
  FROM msgs
)
"""

MESSAGE_INGEST_SQL = MESSAGES_CTE + "SELECT * FROM msgs"

MESSAGE_QUALITY_REPORT_SQL = MESSAGES_CTE + """
SELECT file, reason, count(*) AS lines FROM c WHERE reason IS NOT NULL GROUP BY file, reason
"""

TAG_MESSAGES_SQL = MESSAGES_CTE + "SELECT id, tweet, ticker FROM msgs"

CASHTAG_ROUTING_SQL = MESSAGES_CTE + """
SELECT id, user_id, tweet, created_at, ticker FROM msgs WHERE ticker IS NOT NULL
"""

TICKER_FILE_SPLIT_SQL = MESSAGES_CTE + r"""
SELECT substr(ticker, 2) AS output,
       repeat(' ', greatest(0, 20 - length(CAST(id AS VARCHAR)))) || CAST(id AS VARCHAR) || chr(9) ||
       repeat(' ', greatest(0, 20 - length(user_id))) || user_id || chr(9) ||
       repeat(' ', greatest(0, 140 - length(tweet))) || tweet || chr(9) || created_at AS line
FROM msgs WHERE ticker IS NOT NULL
"""

DEDUPE_MESSAGES_SQL = MESSAGES_CTE + """
SELECT DISTINCT id, user_id, tweet, created_at, ticker FROM msgs
"""

UNION_HOUR_FILES_SQL = MESSAGES_CTE + """
SELECT * FROM msgs WHERE starts_with(file, '20140106/')
UNION ALL
SELECT * FROM msgs WHERE starts_with(file, '20140107/')
"""

FLAT_MAP_TAGS_SQL = MESSAGES_CTE + r"""
SELECT id, CAST(pos AS INTEGER) AS position, tag FROM (
  SELECT id, unnest(tk) AS tag, generate_subscripts(tk, 1) AS pos
  FROM (SELECT id, list_filter(regexp_split_to_array(upper(tweet), '[ \t\r\n\f\v]+'), lambda t: t <> '') AS tk
        FROM msgs))
WHERE regexp_full_match(tag, '\$[A-Z]{1,5}')
"""

MESSAGE_TOKEN_ARRAYS_SQL = MESSAGES_CTE + r"""
SELECT id, CAST(len(tk) AS INTEGER) AS n_tokens, tk[1] AS first_token, cashtags,
       list_sort(list_distinct(cashtags)) AS distinct_cashtags,
       CAST(len(list_distinct(cashtags)) AS INTEGER) AS n_distinct
FROM (SELECT id, tk, list_filter(list_transform(tk, lambda t: upper(t)),
                                 lambda t: regexp_full_match(t, '\$[A-Z]{1,5}')) AS cashtags FROM toks)
"""

TWEET_TICKER_PAIRS_SQL = MESSAGES_CTE + r"""
, tagged AS (
  SELECT row_number() OVER () AS msg, id,
         list_filter(regexp_split_to_array(upper(tweet), '[ \t\r\n\f\v]+'),
                     lambda t: regexp_full_match(t, '\$[A-Z]{1,5}')) AS tags
  FROM msgs
),
flat AS (
  SELECT msg, id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS pos FROM tagged
)
SELECT a.id, a.tag AS tag1, b.tag AS tag2
FROM flat a JOIN flat b ON a.msg = b.msg AND a.pos < b.pos
"""

# Distinct ids per unordered pair of different cashtags and per cashtag.
TICKER_COOCCURRENCE_COUNTS_SQL = MESSAGES_CTE + r"""
, t AS (
  SELECT DISTINCT id, unnest(list_filter(regexp_split_to_array(upper(tweet), '[ \t\r\n\f\v]+'),
                                         lambda x: regexp_full_match(x, '\$[A-Z]{1,5}'))) AS tag
  FROM msgs
),
both_ AS (
  SELECT a.tag AS tag1, b.tag AS tag2, count(DISTINCT a.id) AS messages
  FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag GROUP BY a.tag, b.tag
),
one AS (SELECT tag, count(DISTINCT id) AS n FROM t GROUP BY tag)
SELECT tag1, tag2, messages, o1.n AS tag1_messages, o2.n AS tag2_messages,
       messages / (o1.n + o2.n - messages)::DOUBLE AS jaccard
FROM both_ JOIN one o1 ON o1.tag = tag1 JOIN one o2 ON o2.tag = tag2
"""

MENTION_COUNTS_BY_TICKER_SQL = MESSAGES_CTE + """
SELECT ticker, count(*) AS mentions, count(DISTINCT id) AS messages
FROM msgs WHERE ticker IS NOT NULL GROUP BY ticker
"""

USER_MESSAGE_COUNTS_SQL = MESSAGES_CTE + """
SELECT user_id, count(*) AS messages, count(ticker) AS tagged FROM msgs GROUP BY user_id
"""

TICKER_HOURLY_MENTIONS_SQL = MESSAGES_CTE + """
SELECT ticker, file, count(*) AS mentions FROM msgs WHERE ticker IS NOT NULL GROUP BY ticker, file
"""

TICKER_MESSAGE_LISTS_SQL = MESSAGES_CTE + """
SELECT ticker,
       list(id ORDER BY id, user_id, tweet, created_at) AS ids,
       list(user_id ORDER BY id, user_id, tweet, created_at) AS user_ids,
       list(created_at ORDER BY id, user_id, tweet, created_at) AS created_ats,
       count(*) AS messages
FROM msgs WHERE ticker IS NOT NULL GROUP BY ticker
"""

# The same lists cut into chunks of 10000 consecutive entries per ticker.
TICKER_MESSAGE_CHUNKS_SQL = MESSAGES_CTE + """
, n AS (
  SELECT ticker, id, user_id, created_at,
         row_number() OVER (PARTITION BY ticker ORDER BY id, user_id, tweet, created_at) AS p
  FROM msgs WHERE ticker IS NOT NULL
)
SELECT ticker, (p - 1) // 10000 AS chunk, min(p) AS first_position,
       list(id ORDER BY p) AS ids, list(user_id ORDER BY p) AS user_ids,
       list(created_at ORDER BY p) AS created_ats, count(*) AS messages
FROM n GROUP BY ticker, (p - 1) // 10000
"""

TICKER_MENTION_STREAM_SQL = MESSAGES_CTE + """
SELECT ticker, count(*) AS mentions FROM msgs WHERE ticker IS NOT NULL GROUP BY ticker
"""


def _mention_return_join_sql() -> str:
    prices_part = PRICES_CTE.strip()[len("WITH"):]
    return MESSAGES_CTE + "," + prices_part + r"""
, uniq AS (SELECT DISTINCT id, user_id, tweet, created_at, ticker FROM msgs WHERE ticker IS NOT NULL),
days AS (
  SELECT substr(ticker, 2) AS symbol,
         CAST(try_strptime(regexp_replace(created_at, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'),
                           '%a %b %d %H:%M:%S +0000 %Y') AS DATE) AS trade_date,
         id
  FROM uniq
),
per_day AS (
  SELECT symbol, trade_date, count(DISTINCT id) AS messages FROM days
  WHERE trade_date IS NOT NULL GROUP BY symbol, trade_date
)
SELECT d.symbol, d.trade_date, d.messages, r.log_return
FROM per_day d JOIN rets r ON r.symbol = d.symbol AND r.trade_date = d.trade_date
"""


MENTION_RETURN_JOIN_SQL = _mention_return_join_sql()

# Per ticker: rows, distinct users (NULL user ids count as one user, as in a
# grouping), the most rows from one user and that user's share.
TICKER_USER_REACH_SQL = MESSAGES_CTE + """
, u AS (SELECT ticker, user_id, count(*) AS n FROM msgs WHERE ticker IS NOT NULL GROUP BY ticker, user_id)
SELECT ticker, sum(n)::BIGINT AS messages, count(*) AS users, max(n) AS top_user_messages,
       max(n) / sum(n)::DOUBLE AS top_user_share
FROM u GROUP BY ticker
"""

# Per symbol: days of the mention/return join and the correlation of the
# day's distinct messages with the following return.
MENTION_RETURN_CORRELATION_SQL = f"""
SELECT symbol, count(*) AS days,
       CASE WHEN stddev_samp(messages) * stddev_samp(log_return) = 0 THEN NULL
            ELSE covar_samp(CAST(messages AS DOUBLE), log_return)
                 / (stddev_samp(messages) * stddev_samp(log_return)) END AS correlation
FROM ({MENTION_RETURN_JOIN_SQL}) GROUP BY symbol
"""
