"""Ordered analytics over daily series keyed by (symbol, date)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_keys(by: str | list[str]) -> list[str]:
    """One group column or several, as a list."""
    return [by] if isinstance(by, str) else list(by)


def _both_numbers(a: Column, b: Column) -> Column:
    return a.isNotNull() & b.isNotNull() & ~F.isnan(a) & ~F.isnan(b)


def direction_flags(open_: Column, close: Column) -> tuple[Column, Column, Column]:
    """(gained, lost, unchanged) booleans comparing a row's close with its
    own open; all false when either is NULL or NaN (Spark orders NaN above
    every number and treats NaN = NaN as true, so NaN is excluded first)."""
    ok = _both_numbers(open_, close)
    return ok & (close > open_), ok & (close < open_), ok & (close == open_)


def direction_counts(df: DataFrame, by: list[str], open_: str = "open", close: str = "close",
                     days: str | None = None) -> DataFrame:
    """Per group, the rows closing above, below and at the open, in one
    aggregate with partial counts before the shuffle."""
    g, l, u = direction_flags(F.col(open_), F.col(close))
    aggs = [F.count_if(g).alias("gained"), F.count_if(l).alias("lost"), F.count_if(u).alias("unchanged")]
    if days:
        aggs.append(F.count(F.lit(1)).alias(days))
    return df.groupBy(*by).agg(*aggs)


def log_returns(closes: DataFrame, by: str | list[str] = "symbol", time: str = "trade_date",
                price: str = "close") -> DataFrame:
    """ln(next price) - ln(price), labelled with the earlier time.

    ``closes`` must hold one positive price per (by, time); a series of n
    points gives n - 1 rows. The window is partitioned by ``by`` over those
    pre-aggregated points, so a group is at most one row per date.
    """
    keys = group_keys(by)
    w = Window.partitionBy(*keys).orderBy(time)
    nxt = closes.select(*keys, time, price,
                        F.lead(time).over(w).alias("next_date"),
                        F.lead(price).over(w).alias("_next"))
    return (nxt.where(F.col("next_date").isNotNull())
            .select(*keys, time, "next_date", (F.ln("_next") - F.ln(price)).alias("log_return")))


def total_log_return(closes: DataFrame, by: str | list[str] = "symbol", time: str = "trade_date",
                     price: str = "close") -> DataFrame:
    """Sum of the daily log returns per group without a window: the sum
    telescopes to ln(last price) - ln(first price)."""
    keys = group_keys(by)
    agg = closes.groupBy(*keys).agg(
        F.max_by(price, time).alias("_last"), F.min_by(price, time).alias("_first"),
        F.count(F.lit(1)).alias("_n"))
    return agg.select(
        *keys,
        F.when(F.col("_n") > 1, F.ln("_last") - F.ln("_first")).alias("total_log_return"),
        (F.col("_n") - 1).cast("long").alias("returns"))


def close_pairs_within(closes: DataFrame, max_days: int, min_move: float, by: str | list[str] = "symbol",
                       time: str = "trade_date", price: str = "close") -> DataFrame:
    """Pairs (d1, d2) of one group with 0 < d2 - d1 <= max_days and
    |ln p2 - ln p1| >= min_move.

    ``closes`` holds one price per (group, date). A window per group with a
    range frame of the next ``max_days`` calendar days gathers each date's
    later partners (at most ``max_days`` of them), so the range condition
    needs no self-join: the input is read and shuffled once, and a group's
    window holds one row per trading date.
    """
    keys = group_keys(by)
    day = F.datediff(F.col(time), F.lit("1970-01-01"))
    w = Window.partitionBy(*keys).orderBy("_day").rangeBetween(1, max_days)
    later = F.collect_list(F.struct(F.col("d1").alias("d2"), F.col("_p1").alias("_p2"))).over(w)
    ahead = (closes.select(*keys, F.col(time).alias("d1"), F.col(price).alias("_p1"), day.alias("_day"))
                   .withColumn("_ahead", later))
    move = F.ln("_p2") - F.ln("_p1")
    return (ahead.select(*keys, "d1", "_p1", F.inline("_ahead"))
                 .select(*keys, "d1", "d2", move.alias("move"))
                 .where(F.abs("move") >= min_move))


def ordered_fold(df: DataFrame, keys: list[str], order_by: list[str], fields: list[str],
                 init: Column, step, out: str = "result") -> DataFrame:
    """Per group of ``keys``, a left fold over the group's rows in
    ``order_by`` order: ``step(acc, row)`` receives the accumulator and a
    struct with the ``order_by`` and ``fields`` columns, starting from
    ``init``. Ties in ``order_by`` are broken by the fields.

    The group's rows are gathered into one sorted list, so this is meant for
    groups bounded by something other than the data volume (years of a
    county, dates of a ticker); aggregate such groups first.
    """
    rows = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in [*order_by, *fields]])))
    per = df.groupBy(*keys).agg(rows.alias("_rows"))
    return per.select(*keys, F.aggregate("_rows", init, step).alias(out))


def longest_rising_runs(closes: DataFrame, by: str | list[str] = "symbol", time: str = "trade_date",
                        price: str = "close") -> DataFrame:
    """Per group, the longest run of consecutive points whose price is above
    the previous point's: ``days`` (rising points in the run), ``first_date``
    and ``last_date``; the earliest run wins ties. Groups without a rising
    point get no row.

    ``closes`` holds one price per (group, time). Runs are found with the
    row-number difference: within a run the position among all points and
    the position among rising points grow together. The windows are
    partitioned by group over one row per point, and the pick of the longest
    run keeps fixed-width values so it stays hash-based.
    """
    keys = group_keys(by)
    w = Window.partitionBy(*keys).orderBy(time)
    marked = closes.select(*keys, time, (F.col(price) > F.lag(price).over(w)).alias("_up"),
                           F.row_number().over(w).alias("_i"))
    runs = (marked.where(F.col("_up"))
                  .withColumn("_run", F.col("_i") - F.row_number().over(w))
                  .groupBy(*keys, "_run")
                  .agg(F.count(F.lit(1)).alias("days"), F.min(time).alias("first_date"),
                       F.max(time).alias("last_date")))
    # One number orders runs by length, then earlier start (runs never share
    # a start).
    order = F.col("days") * F.lit(10_000_000) - F.datediff(F.col("first_date"), F.lit("1970-01-01"))
    return runs.withColumn("_o", order).groupBy(*keys).agg(
        F.max_by("days", "_o").alias("days"), F.max_by("first_date", "_o").alias("first_date"),
        F.max_by("last_date", "_o").alias("last_date"))
