"""Share-allocation jobs: parse submitted vectors, score them by quadratic
risk and rank them; enumerate allocations that spend a budget."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold import tables
from sparkfold.functions.numbers import all_distinct, all_nonzero
from sparkfold.operators import series
from sparkfold.operators.combinatorics import weighted_sum
from sparkfold.operators.risk import RISK_MATRIX, quadratic_risk, rank_by_risk
from sparkfold.sources.prices import parsed_prices, positive_closes
from sparkfold.sources.text import write_tsv
from sparkfold.sources.typed_text import classify_vectors

VECTOR = ["k1", "k2", "k3", "k4"]
# Default prices of the four assets and the default budget and tolerance.
ASSET_PRICES = (27, 64, 41, 52)
BUDGET, TOLERANCE = 1000, 1
# Default tickers and day for pricing allocations at market closes.
CLOSE_SYMBOLS = ("QZX", "VRB", "KLO", "MYT")
CLOSE_DATE = "2013-12-31"


def allocation_lines(spark: SparkSession, root: str) -> DataFrame:
    """The ``allocation_lines`` table as stored."""
    return tables.load(spark, root, "allocation_lines")


def allocation_ingest(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """(line, vector, size) of every fully numeric line."""
    c = classify_vectors(allocation_lines(spark, root))
    if rejects:
        c.where(F.col("reason").isNotNull()).select("line", "reason").write.mode("overwrite").parquet(rejects)
    return c.where(F.col("reason").isNull()).select("line", "vector", "size")


def _vectors4(spark: SparkSession, root: str) -> DataFrame:
    v = allocation_ingest(spark, root).where(F.col("size") == 4)
    return v.select(*[F.col("vector")[i].alias(k) for i, k in enumerate(VECTOR)])


def allocation_risk(spark: SparkSession, root: str, matrix=RISK_MATRIX) -> DataFrame:
    """Every submitted four-asset share vector with its quadratic risk under ``matrix``."""
    v = _vectors4(spark, root)
    return v.withColumn("risk", quadratic_risk([F.col(k) for k in VECTOR], matrix))


def allocation_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines rejected for parsing or for not holding four values."""
    c = classify_vectors(allocation_lines(spark, root))
    reason = F.coalesce("reason", F.when(F.col("size") != 4, F.lit("size")))
    return c.select("line", reason.alias("reason")).where(F.col("reason").isNotNull())


def row_predicates(spark: SparkSession, root: str) -> DataFrame:
    """Share vectors flagged when all four counts differ and when none is zero."""
    cols = [F.col(k) for k in VECTOR]
    return _vectors4(spark, root).select(
        *VECTOR, all_distinct(cols).alias("all_distinct"), all_nonzero(cols).alias("all_nonzero"))


def rank_allocations_by_risk(spark: SparkSession, root: str) -> DataFrame:
    """Scored share vectors from lowest to highest risk, numbered without gaps."""
    ranked = rank_by_risk(allocation_risk(spark, root), VECTOR)
    return ranked.select("rank", *VECTOR, "risk")


def lowest_risk_allocations(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` lowest-risk vectors: a top-k sort (no full sort), then
    numbered."""
    order = [F.col("risk"), *[F.col(k) for k in VECTOR]]
    best = allocation_risk(spark, root).orderBy(*order).limit(top)
    rank = F.row_number().over(Window.orderBy(*order)).cast("long")
    return best.select(rank.alias("rank"), *VECTOR, "risk")


def return_covariance(spark: SparkSession, root: str, symbols=CLOSE_SYMBOLS) -> list[list[float | None]]:
    """Sample covariance matrix of the daily log returns of ``symbols``.

    Returns come from each symbol's one close per trading date; they are
    pivoted to one row per date (one column per symbol) and every pair is
    reduced with ``covar_samp`` in a single aggregate, each pair over the
    dates where both symbols have a return. Only that one row of
    n(n+1)/2 numbers reaches the driver; a cell is None when a pair shares
    fewer than two dates.
    """
    syms = list(symbols)
    closes = positive_closes(parsed_prices(tables.load(spark, root, "daily_prices"))
                             .where(F.col("symbol").isin(syms)))
    wide = (series.log_returns(closes).groupBy("trade_date")
            .pivot("symbol", syms).agg(F.max("log_return")))
    cells = [(i, j) for i in range(len(syms)) for j in range(i, len(syms))]
    row = wide.agg(*[F.covar_samp(F.col(f"`{syms[i]}`"), F.col(f"`{syms[j]}`")).alias(f"c{i}_{j}")
                     for i, j in cells]).collect()[0]
    matrix = [[None] * len(syms) for _ in syms]
    for i, j in cells:
        value = row[f"c{i}_{j}"]
        matrix[i][j] = matrix[j][i] = None if value is None or math.isnan(value) else float(value)
    return matrix


def allocation_return_risk(spark: SparkSession, root: str, symbols=CLOSE_SYMBOLS) -> DataFrame:
    """Every submitted four-asset share vector scored by w'Sw, where S is the
    sample covariance of the daily log returns of ``symbols`` (in the order
    of k1..k4) instead of a fixed matrix; NULL risk when S has an empty
    cell. The scoring is one column expression over the vectors."""
    if len(symbols) != len(VECTOR):
        raise ValueError(f"need {len(VECTOR)} symbols, one per share count")
    matrix = return_covariance(spark, root, symbols)
    v = _vectors4(spark, root)
    if any(c is None for r in matrix for c in r):
        risk = F.lit(None).cast("double")
    else:
        risk = quadratic_risk([F.col(k) for k in VECTOR], matrix)
    return v.withColumn("risk", risk)


def budget_allocations(spark: SparkSession, prices=ASSET_PRICES, target=BUDGET, error=TOLERANCE,
                       complete: bool = False, positive: bool = False,
                       out: str | None = None) -> DataFrame:
    """Integer share counts whose cost is within ``error`` of ``target``."""
    result = weighted_sum(spark, prices, target, error, complete=complete, positive=positive)
    if out:
        write_tsv(result, out, order_by=list(result.columns))
    return result


def portfolio_search(spark: SparkSession, prices=ASSET_PRICES, target=BUDGET, error=TOLERANCE,
                     matrix=RISK_MATRIX, out: str | None = None) -> DataFrame:
    """Allocations of the budget, scored by risk and ranked lowest first,
    in one plan from enumeration to ranking."""
    alloc = budget_allocations(spark, prices, target, error, out=out)
    cols = list(alloc.columns)
    scored = alloc.withColumn("risk", quadratic_risk([F.col(c).cast("double") for c in cols], matrix))
    ranked = rank_by_risk(scored, cols)
    return ranked.select(*cols, "risk", F.col("rank").cast("int").alias("rank"))


def close_price_allocations(spark: SparkSession, root: str, symbols=CLOSE_SYMBOLS,
                            day: str = CLOSE_DATE, target=BUDGET, error=TOLERANCE) -> DataFrame:
    """Share counts of ``symbols`` whose cost at the closes of ``day`` is
    within ``error`` of ``target``, prices taken exactly in cents.

    The closes are found with one filtered aggregate over the price table;
    only one value per symbol reaches the driver. A symbol without a single
    positive close that day makes the result empty."""
    rows = (parsed_prices(tables.load(spark, root, "daily_prices"))
            .where((F.col("trade_date") == F.lit(day).cast("date")) & F.col("symbol").isin(list(symbols)))
            .groupBy("symbol")
            .agg(F.min("close").alias("lo"), F.max("close").alias("hi"),
                 F.count_if(F.col("close").isNull() | F.isnan("close") | (F.col("close") <= 0)).alias("bad"))
            .collect())
    found = {r["symbol"]: r for r in rows}
    cols = [f"k{i}" for i in range(1, len(symbols) + 1)]
    empty = spark.createDataFrame([], ", ".join(f"{c} int" for c in cols) + ", cost double")
    closes = []
    for s in symbols:
        r = found.get(s)
        if r is None or r["bad"] or r["lo"] != r["hi"]:
            return empty
        closes.append(round(r["lo"] * 100))
    cents = weighted_sum(spark, closes, int(round(target * 100)), int(round(error * 100)), scale=1)
    cost = None
    for c, w in zip(cols, closes):
        term = F.col(c).cast("long") * w
        cost = term if cost is None else cost + term
    return cents.select(*cols, (cost / F.lit(100.0)).alias("cost"))
