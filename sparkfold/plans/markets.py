"""Jobs over the whole market: one clean close per ticker and market date, and
what tickers' histories say about each other."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.numbers import safe_corr
from sparkfold.operators.combinatorics import weighted_sum
from sparkfold.operators.portfolio import least_variance
from sparkfold.operators.risk import quadratic_risk, rank_by_risk
from sparkfold.plans.prices import REPORT_YEAR, daily_prices, prices
from sparkfold.sources.prices import classify_prices
from sparkfold.sources.text import write_tsv

BENCHMARKS = ("QZX", "VRB", "KLO")
PORTFOLIO = ("QZX", "VRB", "KLO", "MYT")


def _positive(x):
    """Whether a price is a finite number above 0."""
    return (x > 0) & (x < float("inf"))


def market_dates(history: DataFrame) -> DataFrame:
    """The dates with a trade of any symbol, numbered from 0 as ``day``: one row
    per calendar day at most."""
    days = history.agg(F.array_sort(F.collect_set("trade_date")).alias("days"))
    return days.select(F.posexplode("days").alias("day", "trade_date"))


def numbered_history(bars: DataFrame) -> DataFrame:
    """One close per symbol and market date between the symbol's first and last
    trade, with the date's number ``day``. ``bars`` are classified price rows.

    Rows are reduced to one per symbol and date first, so a window holds at most
    one row per calendar day. Each trade then stands for itself and the untraded
    market dates up to the next one."""
    per_day = (bars.where(F.col("trade_date").isNotNull() & _positive(F.col("close")))
               .groupBy("symbol", "trade_date").agg(F.min("close").alias("close"), F.max("close").alias("_high")))
    traded = per_day.where(F.col("close") == F.col("_high")).drop("_high")
    days = market_dates(traded)
    following = F.lead("day", 1).over(Window.partitionBy("symbol").orderBy("day"))
    runs = traded.join(days, "trade_date").select("symbol", "close", "day", following.alias("_next"))
    filled = runs.select("symbol", "close", F.col("day").alias("_from"),
                         F.explode(F.sequence("day", F.coalesce(F.col("_next") - 1, F.col("day")))).alias("day"))
    return filled.join(days, "day").select("symbol", "trade_date", "close", (F.col("day") == F.col("_from")).alias("traded"),
                                           (F.col("day") - F.col("_from")).alias("idle_days"), "day")


def price_history(spark: SparkSession, root: str, last_year: int = 2099, quarantine: str | None = None,
                  rejects: str | None = None) -> DataFrame:
    """One close per ticker and market date from its first to its last trade.

    A market date is a date on which any ticker trades. On dates without a trade
    of its own a ticker keeps its last close; ``idle_days`` counts the market
    dates since. Rows that give one ticker different closes on one date are all
    set aside, and the ticker counts as untraded then. With ``quarantine`` those
    rows are written there; with ``rejects``, the rows without a usable date or
    close, with their reason. Two-digit years end with ``last_year``."""
    bars = classify_prices(daily_prices(spark, root), last_year)
    valid = _positive(F.col("close"))
    if quarantine:
        good = bars.where(F.col("trade_date").isNotNull() & valid)
        torn = good.groupBy("symbol", "trade_date").agg(F.min("close").alias("_low"), F.max("close").alias("_high")).where("_low < _high")
        good.join(torn, ["symbol", "trade_date"], "left_semi").write.mode("overwrite").parquet(quarantine)
    if rejects:
        reason = F.when(F.col("trade_date").isNull(), "bad_date").when(~F.coalesce(valid, F.lit(False)), "bad_close")
        bars.withColumn("reason", reason).where("reason is not null").select("symbol", "date", "close", "reason").write.mode("overwrite").parquet(rejects)
    return numbered_history(bars).drop("day")


def history_returns(history: DataFrame) -> DataFrame:
    """``symbol, day, log_return`` from each market date's close before."""
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    return history.withColumn("log_return", F.ln("close") - F.ln(before)).where("log_return is not null").select("symbol", "day", "log_return")


def benchmark_co_movement(spark: SparkSession, root: str, benchmarks: Sequence[str] = BENCHMARKS, first_year: int = 2008,
                          last_year: int = 2013) -> DataFrame:
    """Per ticker and benchmark: the dates both traded, those both gained or
    both lost on, the correlation of their open-to-close moves, and the
    benchmark's place among the ticker's correlations.

    A date with differing bars of a ticker is skipped. All tickers meet the few
    benchmarks' bars, one per benchmark and date; no two series are joined whole."""
    good = prices(spark, root).where(F.year("trade_date").between(first_year, last_year) & _positive(F.col("open")) & _positive(F.col("close")))
    bars = good.groupBy("symbol", "trade_date").agg(F.min("open").alias("open"), F.max("open").alias("_open"), F.min("close").alias("close"), F.max("close").alias("_close"))
    moves = (bars.where("open = _open and close = _close")
             .select("symbol", "trade_date", (F.ln("close") - F.ln("open")).alias("move"), F.signum(F.col("close") - F.col("open")).alias("side")))
    known = moves.where(F.col("symbol").isin(list(benchmarks))).select(F.col("symbol").alias("benchmark"), "trade_date", F.col("move").alias("its_move"), F.col("side").alias("its_side"))
    pairs = moves.join(known, "trade_date").where("symbol <> benchmark")
    varied = (F.min("move") < F.max("move")) & (F.min("its_move") < F.max("its_move"))
    compared = pairs.groupBy("symbol", "benchmark").agg(
        F.count("*").alias("days"), F.count_if(F.expr("side > 0 and its_side > 0")).alias("both_gained"), F.count_if(F.expr("side < 0 and its_side < 0")).alias("both_lost"),
        F.when(varied, safe_corr(F.col("move"), F.col("its_move"))).alias("correlation"))
    order = Window.partitionBy("symbol").orderBy(F.desc_nulls_last("correlation"), "benchmark")
    return compared.withColumn("closeness", F.row_number().over(order))


def minimum_variance_portfolio(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """Weights over all tickers, none negative, whose daily returns of ``year``
    vary least: within 1 % of the equal-weight variance of the best possible.

    Tickers without a close on every market date of the year take no part."""
    history = numbered_history(classify_prices(daily_prices(spark, root))).where(F.year("trade_date") == year)
    dates = history.where("traded").agg(F.count_distinct("day")).first()[0]
    empty = spark.createDataFrame([], "symbol string, weight double, variance double")
    if dates < 3:
        return empty
    series = (history.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("day", "close"))).alias("closes")).where(F.size("closes") == dates)
              .select("symbol", F.transform("closes", lambda x: F.ln(x["close"])).alias("logs"))
              .select("symbol", F.zip_with(F.slice("logs", 2, dates - 1), F.slice("logs", 1, dates - 1), lambda a, b: a - b).alias("returns")))
    return least_variance(series, "symbol", "returns", tolerance=0.01)


def price_portfolio_search(spark: SparkSession, root: str, symbols: Sequence[str] = PORTFOLIO, day: str = "2013-12-31", target=10_000, error=10,
                           out: str | None = None) -> DataFrame:
    """Every way to spend ``target``, give or take ``error``, on four tickers at
    the closes of ``day``, ranked by the risk of the tickers' returns that year.

    Costs are exact decimals. Risk is k'Sk with S the sample covariance of the
    log returns between the year's dates up to ``day`` on which all four trade.
    With ``out`` the result is written as headerless tab-separated text. Empty
    when a ticker does not trade on ``day`` or fewer than three dates are shared."""
    names = list(symbols)
    date = F.lit(day).cast("date")
    bars = classify_prices(daily_prices(spark, root)).where(F.col("symbol").isin(names) & (F.year("trade_date") == F.year(date)) & (F.col("trade_date") <= date))
    closes = (bars.where(_positive(F.col("close"))).groupBy("symbol", "trade_date").agg(F.min("close").alias("close"), F.max("close").alias("_high"))
              .where("close = _high").groupBy("trade_date").pivot("symbol", names).agg(F.max("close")).toDF("trade_date", *(f"c{i}" for i in range(len(names)))).dropna())
    # At most one row for each day of a year.
    by_date = Window.partitionBy().orderBy("trade_date")
    logs = closes.select("trade_date", *closes.columns[1:], *((F.ln(c) - F.ln(F.lag(c).over(by_date))).alias(f"r{c}") for c in closes.columns[1:]))
    cells = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    row = logs.agg(F.count("*").alias("dates"), F.max("trade_date").cast("string").alias("last"), *(F.max_by(c, "trade_date").alias(c) for c in closes.columns[1:]),
                   *(F.covar_samp(f"rc{i}", f"rc{j}").alias(f"s{i}_{j}") for i, j in cells)).first()
    counts = [f"k{i + 1}" for i in range(len(names))]
    if row["dates"] < 3 or row["last"] != day:
        result = spark.createDataFrame([], ", ".join(f"{k} int" for k in counts) + ", cost double, risk double, rank bigint")
    else:
        weights = [Decimal(str(row[c])) for c in closes.columns[1:]]
        places = max(0, *(-w.as_tuple().exponent for w in weights))
        exact = sum((F.col(k).cast("long") * int(w.scaleb(places)) for k, w in zip(counts, weights)), F.lit(0))
        matrix = [[row[f"s{max(i, j)}_{min(i, j)}"] for j in range(len(names))] for i in range(len(names))]
        found = weighted_sum(spark, weights, target, error).withColumn("cost", exact / F.lit(float(10 ** places)))
        result = rank_by_risk(found.withColumn("risk", quadratic_risk([F.col(k).cast("double") for k in counts], matrix)), counts)
    if out:
        write_tsv(result, out, order_by=["rank"])
    return result
