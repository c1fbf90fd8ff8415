import pytest

from sparkfold.plans import messages, messages_sql, prices, prices_sql
from tests.oracle import assert_same, duck

CASES = [
    ("message_ingest", messages.message_ingest, messages_sql.MESSAGE_INGEST_SQL),
    ("message_quality_report", messages.message_quality_report, messages_sql.MESSAGE_QUALITY_REPORT_SQL),
    ("tag_messages", messages.tag_messages, messages_sql.TAG_MESSAGES_SQL),
    ("cashtag_routing", messages.cashtag_routing, messages_sql.CASHTAG_ROUTING_SQL),
    ("ticker_file_split", messages.ticker_file_split, messages_sql.TICKER_FILE_SPLIT_SQL),
    ("dedupe_messages", messages.dedupe_messages, messages_sql.DEDUPE_MESSAGES_SQL),
    ("union_hour_files", messages.union_hour_files, messages_sql.UNION_HOUR_FILES_SQL),
    ("flat_map_tags", messages.flat_map_tags, messages_sql.FLAT_MAP_TAGS_SQL),
    ("message_token_arrays", messages.message_token_arrays, messages_sql.MESSAGE_TOKEN_ARRAYS_SQL),
    ("tweet_ticker_pairs", messages.tweet_ticker_pairs, messages_sql.TWEET_TICKER_PAIRS_SQL),
    ("ticker_cooccurrence_counts", messages.ticker_cooccurrence_counts,
     messages_sql.TICKER_COOCCURRENCE_COUNTS_SQL),
    ("mention_counts_by_ticker", messages.mention_counts_by_ticker, messages_sql.MENTION_COUNTS_BY_TICKER_SQL),
    ("user_message_counts", messages.user_message_counts, messages_sql.USER_MESSAGE_COUNTS_SQL),
    ("ticker_hourly_mentions", messages.ticker_hourly_mentions, messages_sql.TICKER_HOURLY_MENTIONS_SQL),
    ("ticker_message_chunks", messages.ticker_message_chunks, messages_sql.TICKER_MESSAGE_CHUNKS_SQL),
    ("mention_return_join", messages.mention_return_join, messages_sql.MENTION_RETURN_JOIN_SQL),
    ("ticker_user_reach", messages.ticker_user_reach, messages_sql.TICKER_USER_REACH_SQL),
    ("longest_up_streaks", prices.longest_up_streaks, prices_sql.LONGEST_UP_STREAKS_SQL),
    ("mention_return_correlation", messages.mention_return_correlation,
     messages_sql.MENTION_RETURN_CORRELATION_SQL),
    ("price_ingest", prices.price_ingest, prices_sql.PRICE_INGEST_SQL),
    ("project_columns", prices.project_columns, prices_sql.PROJECT_COLUMNS_SQL),
    ("rename_columns", prices.rename_columns, prices_sql.RENAME_COLUMNS_SQL),
    ("derive_columns", prices.derive_columns, prices_sql.DERIVE_COLUMNS_SQL),
    ("direction_flags", prices.direction_flags, prices_sql.DIRECTION_FLAGS_SQL),
    ("price_math", prices.price_math, prices_sql.PRICE_MATH_SQL),
    ("price_date_parts", prices.price_date_parts, prices_sql.PRICE_DATE_PARTS_SQL),
    ("yearly_direction_counts", prices.yearly_direction_counts, prices_sql.YEARLY_DIRECTION_COUNTS_SQL),
    ("direction_counts_by_year", prices.direction_counts_by_year, prices_sql.DIRECTION_COUNTS_BY_YEAR_SQL),
    ("symbol_log_returns", prices.symbol_log_returns, prices_sql.SYMBOL_LOG_RETURNS_SQL),
    ("symbol_yearly_volatility", prices.symbol_yearly_volatility, prices_sql.SYMBOL_YEARLY_VOLATILITY_SQL),
    ("yearly_log_return", prices.yearly_log_return, prices_sql.YEARLY_LOG_RETURN_SQL),
    ("big_move_pairs", prices.big_move_pairs, prices_sql.BIG_MOVE_PAIRS_SQL),
    ("symbol_date_grid", prices.symbol_date_grid, prices_sql.SYMBOL_DATE_GRID_SQL),
    ("price_calendar_order", prices.price_calendar_order, prices_sql.PRICE_CALENDAR_ORDER_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, name, query, sql):
    root = request.getfixturevalue(folder)
    df = query(spark, root)
    if name == "price_calendar_order":
        # Rows of one symbol and date may take their positions in any order:
        # compare the positions and, apart from them, the closes.
        assert_same(df.select("symbol", "trade_date", "close"), root, f"SELECT symbol, trade_date, close FROM ({sql})")
        df, sql = df.drop("close"), f"SELECT symbol, position, trade_date FROM ({sql})"
    assert_same(df, root, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_message_chunks_concatenate_to_lists(spark, request, folder):
    root = request.getfixturevalue(folder)
    size = 3
    chunks = messages.ticker_message_chunks(spark, root, chunk_size=size).collect()
    joined = {}
    for r in sorted(chunks, key=lambda r: (r["ticker"], r["chunk"])):
        assert 1 <= r["messages"] <= size
        assert r["first_position"] == r["chunk"] * size + 1
        ids, users, times = joined.setdefault(r["ticker"], ([], [], []))
        assert len(ids) == r["first_position"] - 1
        ids.extend(r["ids"])
        users.extend(r["user_ids"])
        times.extend(r["created_ats"])
    lists = {ticker: (ids, users, times) for ticker, ids, users, times, _ in
             duck(root).execute(messages_sql.TICKER_MESSAGE_LISTS_SQL).fetchall()}
    assert joined == lists


def test_return_join_shuffles_no_message_texts(spark, tiny):
    plan = messages.mention_return_join(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    aggregates = [part for part in plan.split("\n") if "Aggregate" in part]
    assert aggregates and not any("tweet#" in part.split("], [")[0] or "user_id" in part for part in aggregates)


def test_correlation_of_a_constant_side_is_null(spark):
    import pyspark.sql.functions as F

    from sparkfold.functions.numbers import safe_corr

    # Made-up pairs: ticker A has the same count every day, B varies, C has one day.
    rows = [("A", 1, 0.1), ("A", 1, -0.2), ("B", 1, 0.1), ("B", 3, 0.3), ("B", 2, 0.2), ("C", 2, 0.5)]
    df = spark.createDataFrame(rows, "symbol string, messages bigint, log_return double")
    got = {r["symbol"]: r["r"] for r in df.groupBy("symbol").agg(
        safe_corr(F.col("messages"), F.col("log_return")).alias("r")).collect()}
    assert got["A"] is None and got["C"] is None
    assert abs(got["B"] - 1.0) < 1e-12
