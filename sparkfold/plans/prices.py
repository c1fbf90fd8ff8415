"""Daily price jobs over ``daily_prices`` (symbol, d-MMM-yy date text,
open, high, low, close, volume)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold import tables
from sparkfold.functions.numbers import finite, safe_ln
from sparkfold.operators import series
from sparkfold.operators.ordering import position_within
from sparkfold.sources import prices as price_src
from sparkfold.sources.text import write_tsv

REPORT_YEAR = 2013


def daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """The ``daily_prices`` table as stored."""
    return tables.load(spark, root, "daily_prices")


def prices(spark: SparkSession, root: str) -> DataFrame:
    """Price bars whose day-month-year date text parses, with their ``trade_date``."""
    return price_src.parsed_prices(daily_prices(spark, root))


def price_ingest(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Bars whose date text is a calendar date; with ``rejects`` the other
    rows are written there with their reason."""
    if rejects:
        price_src.rejected_prices(daily_prices(spark, root)).write.mode("overwrite").parquet(rejects)
    return prices(spark, root)


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Symbol, date text, open and close of every price row."""
    return daily_prices(spark, root).select("symbol", "date", "open", "close")


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """The price table with symbol renamed to ticker and date to day_text."""
    return daily_prices(spark, root).withColumnsRenamed({"symbol": "ticker", "date": "day_text"})


def derive_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each parsed bar with its daily change, its range and an up, down or flat label."""
    o, c = F.col("open"), F.col("close")
    gained, lost, same = series.direction_flags(o, c)
    direction = F.when(gained, "up").when(lost, "down").when(same, "flat")
    return prices(spark, root).withColumns({
        "change": c - o,
        "spread": F.col("high") - F.col("low"),
        "direction": direction,
    }).select("symbol", "trade_date", "open", "close", "change", "spread", "direction")


def direction_flags(spark: SparkSession, root: str) -> DataFrame:
    """The sign of close minus open of each bar as three one-hot integer columns."""
    gained, lost, same = series.direction_flags(F.col("open"), F.col("close"))
    return prices(spark, root).select(
        "symbol", "trade_date",
        gained.cast("int").alias("gained"), lost.cast("int").alias("lost"),
        same.cast("int").alias("unchanged"))


def price_math(spark: SparkSession, root: str) -> DataFrame:
    """Arithmetic on each bar's open and close: change, absolute change, log of close, ratio, truncated close."""
    o, c = finite(F.col("open")), finite(F.col("close"))
    change = c - o
    return prices(spark, root).select(
        "symbol", "trade_date",
        change.alias("change"),
        F.abs(change).alias("abs_change"),
        safe_ln(c).alias("log_close"),
        F.try_divide(c, o).alias("ratio"),
        c.try_cast("bigint").alias("whole_close"))


def price_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Day, month and year numbers of each bar's date text, and whether it ends in -13."""
    bars = price_src.classify_prices(daily_prices(spark, root))
    d = F.col("trade_date")
    return bars.select(
        "symbol", "date", "trade_date",
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.year(d).alias("year"),
        F.col("date").endswith("-13").alias("ends_13"))


def price_calendar_order(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's rows numbered in calendar order of their dates."""
    rows = prices(spark, root).select("symbol", "trade_date", "close")
    return position_within(rows, ["symbol"], [F.col("trade_date")]).select(
        "symbol", "position", "trade_date", "close")


def yearly_direction_counts(spark: SparkSession, root: str, year: int = REPORT_YEAR,
                            out: str | None = None) -> DataFrame:
    """Per ticker, the days of ``year`` closing above, below and at the open; optionally written."""
    rows = prices(spark, root).where(F.year("trade_date") == year)
    result = series.direction_counts(rows, ["symbol"])
    if out:
        write_tsv(result, out)
    return result


def direction_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and calendar year, the days closing above, below and at the open, and all days."""
    rows = prices(spark, root).withColumn("year", F.year("trade_date"))
    return series.direction_counts(rows, ["symbol", "year"], days="days")


def daily_closes(spark: SparkSession, root: str) -> DataFrame:
    """One positive close per ticker and trading date (the largest of repeated rows)."""
    return price_src.positive_closes(prices(spark, root))


def symbol_log_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the log return from each trading date's close to the next, labelled with the earlier date."""
    return series.log_returns(daily_closes(spark, root))


# Trading days per year used to annualise a daily standard deviation.
TRADING_DAYS_PER_YEAR = 252


def symbol_yearly_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and calendar year of the return's earlier date: the number
    of daily log returns, their mean, their sample standard deviation (NULL
    below two returns) and the annualised volatility, the standard deviation
    times the square root of 252 trading days.

    One aggregate over the per-symbol return series, which already holds one
    row per trading date."""
    r = symbol_log_returns(spark, root)
    agg = r.groupBy("symbol", F.year("trade_date").alias("year")).agg(
        F.count(F.lit(1)).alias("returns"),
        F.avg("log_return").alias("mean_return"),
        F.stddev_samp("log_return").alias("stddev_return"))
    return agg.withColumn("annualized_volatility",
                          F.col("stddev_return") * F.lit(TRADING_DAYS_PER_YEAR ** 0.5))


def longest_up_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the longest run of consecutive trading dates whose close is
    above the previous trading date's close: its length in days and its first
    and last dates (the earliest run on ties). Tickers without a rising close
    get no row. See :func:`series.longest_rising_runs`."""
    return series.longest_rising_runs(daily_closes(spark, root))


def yearly_log_return(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """Per ticker, the total log return over ``year`` from daily closes."""
    closes = daily_closes(spark, root).where(F.year("trade_date") == year)
    return series.total_log_return(closes)


def big_move_pairs(spark: SparkSession, root: str, max_days: int = 7,
                   min_move: float = 0.1) -> DataFrame:
    """Per ticker, pairs of trading dates at most ``max_days`` apart whose closes differ by at least
    ``min_move`` in log terms."""
    return series.close_pairs_within(daily_closes(spark, root), max_days, min_move)


def symbol_date_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every symbol crossed with every trading date seen, with a flag for
    the pairs that have a price row.

    All dates, one entry per calendar day at most, are read by every task as
    one sorted array (a scalar subquery). Each symbol has its own dates as
    present and the others as absent, without a search per date.
    """
    present = prices(spark, root).select("symbol", "trade_date").distinct()
    per_symbol = present.groupBy("symbol").agg(F.collect_list("trade_date").alias("_own"))
    # The dates are taken from the per-symbol lists, so both sides of the
    # grid read the same shuffle of the price table.
    dates = per_symbol.select(F.explode("_own").alias("trade_date")).distinct()
    # The sorted list of all dates is a scalar subquery: computed once and
    # read by every task as a value, with no join.
    all_dates = dates.agg(F.array_sort(F.collect_list("trade_date"))).scalar()
    own = F.transform("_own", lambda d: F.struct(d.alias("trade_date"), F.lit(True).alias("has_row")))
    others = F.transform(F.array_except("_all", "_own"), lambda d: F.struct(d.alias("trade_date"), F.lit(False).alias("has_row")))
    return per_symbol.withColumn("_all", all_dates).select("symbol", F.inline(F.concat(own, others)))
