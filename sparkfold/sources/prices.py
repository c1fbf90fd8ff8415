"""Daily price bars: (symbol, date text, open, high, low, close, volume)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.functions.dates import parse_day_month_year

PRICE_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume"]


def classify_prices(bars: DataFrame, last_year: int = 2099) -> DataFrame:
    """Add ``trade_date`` (NULL when the date text does not parse). Two-digit
    years lie in the hundred years that end with ``last_year``."""
    return bars.withColumn("trade_date", parse_day_month_year(F.col("date"), last_year))


def parsed_prices(bars: DataFrame) -> DataFrame:
    """Rows whose date parses, values as given (NULL, NaN, <= 0 kept)."""
    return classify_prices(bars).where(F.col("trade_date").isNotNull()).select(*PRICE_COLUMNS)


def rejected_prices(bars: DataFrame) -> DataFrame:
    """Rows whose date text is not a calendar date (header rows included)."""
    return (classify_prices(bars).where(F.col("trade_date").isNull())
            .select("symbol", "date", F.lit("bad_date").alias("reason")))


def positive_closes(prices: DataFrame) -> DataFrame:
    """One close per (symbol, trade_date): the largest positive, non-NaN
    close of that day. Pre-aggregating here bounds every later per-symbol
    group by the number of calendar days."""
    good = prices.where((F.col("close") > 0) & ~F.isnan("close"))
    return good.groupBy("symbol", "trade_date").agg(F.max("close").alias("close"))
