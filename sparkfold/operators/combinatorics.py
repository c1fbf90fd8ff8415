"""Combinatorial tables generated inside Spark.

Results grow combinatorially while inputs are tiny, so every generator
builds its bounds into the plan (no candidate is produced only to be
filtered away) and spreads the rows over the cluster after the first level.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.numbers import ceil_div, floor_div
from sparkfold.operators.ordering import global_position, position_within

# Multiples of one triple that a task generates at a time.
MULTIPLES = 10_000

def _spread(df: DataFrame) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _selections(items: DataFrame, value: str, k: int, order: str | None, by: list[str] | None,
                prefix: str, ordered: bool) -> DataFrame:
    """Selections of ``k`` items: combinations, or permutations when
    ``ordered``. Items are numbered once, selections are generated as numbers,
    and each number is joined to its item at the end; no list of items is ever
    held in one place."""
    if k < 1:
        raise ValueError("k must be at least 1")
    by = by or []
    rank = [F.col(order or value).asc_nulls_last(), F.col(value).asc_nulls_last()]
    rows = items.select(*dict.fromkeys([*by, value, order or value]))
    numbered = position_within(rows, by, rank, "_p") if by else global_position(rows, rank, "_p")
    found = numbered.groupBy(*by).agg(F.max("_p").alias("_n")).where(F.col("_n") >= k)
    for j in range(1, k + 1):
        if j == 3:
            found = _spread(found)
        low = F.lit(1).cast("long") if ordered or j == 1 else F.col(f"_p{j - 1}") + 1
        high = F.col("_n") if ordered else F.col("_n") - k + j
        found = found.withColumn(f"_p{j}", F.explode(F.sequence(low, high)))
        if ordered and j > 1:
            found = found.where(~F.col(f"_p{j}").isin(*[F.col(f"_p{i}") for i in range(1, j)]))
    for j in range(1, k + 1):
        item = numbered.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(by)], F.col("_p").alias("_at"), F.col(value).alias(f"_v{j}"))
        same = F.col(f"_p{j}") == F.col("_at")
        for i, c in enumerate(by):
            same = same & found[c].eqNullSafe(item[f"_g{i}"])
        found = found.join(item, same).drop("_at", *[f"_g{i}" for i in range(len(by))])
    return found.select(*by, *[F.col(f"_v{j}").alias(f"{prefix}{j}") for j in range(1, k + 1)])


def combinations(items: DataFrame, value: str, k: int, order: str | None = None,
                 prefix: str = "k", by: list[str] | None = None) -> DataFrame:
    """All C(n, k) selections of ``k`` items as columns k1..kk, each listed
    in ``order`` (default: the value). Items are taken by position, so equal
    values at different positions are different items. With ``by``, the
    selections are made within each group and the group columns lead."""
    return _selections(items, value, k, order, by, prefix, ordered=False)


def permutations(items: DataFrame, value: str, k: int, order: str | None = None,
                 prefix: str = "k", by: list[str] | None = None) -> DataFrame:
    """All n!/(n-k)! ordered selections of ``k`` different items; with
    ``by``, within each group, the group columns leading."""
    return _selections(items, value, k, order, by, prefix, ordered=True)


def integer_scale(*values) -> int:
    """Smallest power of ten that turns every value into an integer."""
    places = 0
    for v in values:
        exp = Decimal(str(v)).normalize().as_tuple().exponent
        places = max(places, -exp if isinstance(exp, int) and exp < 0 else 0)
    return 10 ** places


def weighted_sum(spark: SparkSession, weights, target, error, complete: bool = False,
                 positive: bool = False, prefix: str = "k", scale: int | None = None) -> DataFrame:
    """All integer vectors k (each >= 0, or >= 1 with ``positive``) with
    |sum(w_i * k_i) - target| <= error.

    The default keeps the classic partial-sum caps: every single amount and
    every partial sum before the last is at most ``target``. ``complete``
    raises every cap to target + error, which yields every solution.
    Amounts are scaled to exact integers; counts are enumerated level by
    level within the remaining budget, and the last count is solved from
    the remaining budget instead of being searched.
    """
    weights = list(weights)
    if not weights:
        raise ValueError("at least one weight is needed")
    if any(w <= 0 for w in weights) or error < 0:
        raise ValueError("weights must be positive and the error non-negative")
    scale = scale or integer_scale(*weights, target, error)
    w = [int(round(Decimal(str(x)) * scale)) for x in weights]
    t = int(round(Decimal(str(target)) * scale))
    e = int(round(Decimal(str(error)) * scale))
    cap = t + e if complete else t
    lo = 1 if positive else 0
    n = len(w)
    if cap < 0:
        return spark.range(0).select(*[F.lit(0).alias(f"{prefix}{i}") for i in range(1, n + 1)])

    df = spark.range(lo, cap // w[0] + 1).select(F.col("id").alias("_c1"), (F.col("id") * w[0]).alias("_s"))
    if n == 1:
        df = df.where(F.abs(F.col("_s") - t) <= e)
    for j in range(2, n + 1):
        wj = w[j - 1]
        if j == 3:
            df = _spread(df)
        if j < n:
            hi = floor_div(F.lit(cap) - F.col("_s"), wj)
            lo_j = F.lit(lo).cast("long")
        else:
            hi = F.least(floor_div(F.lit(t + e) - F.col("_s"), wj), F.lit(cap // wj))
            need = F.lit(t - e) - F.col("_s")
            lo_j = F.greatest(F.lit(lo).cast("long"), ceil_div(need, wj))
        df = (df.withColumn("_lo", lo_j).withColumn("_hi", hi)
                .where(F.col("_lo") <= F.col("_hi"))
                .withColumn(f"_c{j}", F.explode(F.sequence("_lo", "_hi")))
                .withColumn("_s", F.col("_s") + F.col(f"_c{j}") * wj)
                .drop("_lo", "_hi"))
    return df.select(*[F.col(f"_c{i}").cast("int").alias(f"{prefix}{i}") for i in range(1, n + 1)])


def pythagorean_triples(candidates: DataFrame, value: str) -> DataFrame:
    """All (x, y, z) of candidate values >= 1 with x² + y² = z², both orders
    of x and y.

    Rather than testing every pair, every triple is generated from Euclid's
    formula k·(m² - n², 2mn, m² + n²) up to the largest candidate, which
    yields each triple at least once, and then kept when all three values
    are candidates (three hash joins against the candidate set). The work
    is about N·log N for the largest value N instead of N².
    """
    vals = candidates.select(F.col(value).cast("long").alias("v")).where(F.col("v") >= 1).distinct()
    # Counting the candidates (no candidates, no triples) keeps the distinct
    # under this aggregate, so it shares the candidates' shuffle with the
    # semi-joins below and the table is read once.
    top = vals.agg(F.max("v").alias("_n"), F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 0)
    m = top.select("_n", F.explode(F.sequence(F.lit(2).cast("long"),
                                              F.greatest(F.lit(2).cast("long"),
                                                         F.floor(F.sqrt("_n")).cast("long")))).alias("m"))
    m = _spread(m)
    mn = m.select("_n", "m", F.explode(F.sequence(F.lit(1).cast("long"), F.col("m") - 1)).alias("n"))
    mn = mn.where(F.col("m") * F.col("m") + F.col("n") * F.col("n") <= F.col("_n"))
    c0 = F.col("m") * F.col("m") + F.col("n") * F.col("n")
    # The smallest triples have very many multiples: these are generated in
    # blocks that different tasks take.
    last = floor_div(F.col("_n"), c0)
    blocks = _spread(mn.select("m", "n", last.alias("_last"), F.explode(F.sequence(F.lit(1).cast("long"), last, F.lit(MULTIPLES).cast("long"))).alias("_k")))
    mult = blocks.select("m", "n", F.explode(F.sequence("_k", F.least(F.col("_k") + MULTIPLES - 1, F.col("_last")))).alias("k"))
    a = F.col("k") * (F.col("m") * F.col("m") - F.col("n") * F.col("n"))
    b = F.col("k") * 2 * F.col("m") * F.col("n")
    c = F.col("k") * (F.col("m") * F.col("m") + F.col("n") * F.col("n"))
    base = mult.select(a.alias("x"), b.alias("y"), c.alias("z"))
    both = base.unionByName(base.select(F.col("y").alias("x"), F.col("x").alias("y"), "z")).distinct()
    for col in ("x", "y", "z"):
        both = both.join(vals.withColumnRenamed("v", col), col, "left_semi")
    return both.select("x", "y", "z")


def stepped_values(df: DataFrame, upper: str, start: float, step: float,
                   index: str = "i", value: str = "value") -> DataFrame:
    """Per row, i = 0, 1, ... with start + i * step <= ``upper`` (compared as
    doubles); rows whose bound is NULL, NaN, infinite or below start give
    none. The count is estimated by division and then checked exactly."""
    if step <= 0:
        raise ValueError("step must be positive")
    u = F.col(upper)
    finite = u.isNotNull() & ~F.isnan(u) & (F.abs(u) < F.lit(float("inf"))) & (u >= start)
    n = F.floor((u - F.lit(start)) / F.lit(step)).cast("long")
    rows = df.where(finite).withColumn(index, F.explode(F.sequence(F.lit(0).cast("long"), n + 1)))
    v = F.lit(float(start)) + F.col(index) * F.lit(float(step))
    return rows.withColumn(value, v).where(F.col(value) <= u)
