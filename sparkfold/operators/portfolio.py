"""Portfolios of least variance over any number of assets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.session import cut_lineage

#: Assets that enter the small problem at a time.
ENTRANTS = 64


def _simplex(values: np.ndarray) -> np.ndarray:
    """The nearest weights that are at least 0 and sum to 1."""
    falling = np.sort(values)[::-1]
    level = (np.cumsum(falling) - 1) / np.arange(1, len(values) + 1)
    return np.maximum(values - level[np.flatnonzero(falling > level)[-1]], 0)


def _best_weights(returns: np.ndarray, weights: np.ndarray, gap: float, steps: int = 20_000) -> np.ndarray:
    """Weights of the given centred series whose sum is nearest to constant, by
    accelerated projected gradients, to within ``gap`` of the least square."""
    products = returns @ returns.T
    size = 1 / max(np.linalg.eigvalsh(products)[-1], 1e-300)
    ahead, pace = weights, 1.0
    for _ in range(steps):
        slope = products @ weights
        if weights @ slope - slope.min() <= gap:
            break
        after = _simplex(ahead - size * (products @ ahead))
        if (ahead - after) @ (after - weights) > 0:
            pace = 1.0
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, weights, pace = after + (pace - 1) / faster * (after - weights), after, faster
    return weights


def least_variance(series: DataFrame, key: str, returns: str, tolerance: float = 0.01) -> DataFrame:
    """Weights of all assets, none negative and 1 in sum, whose combined returns
    vary least. ``returns`` holds one array per asset, all of the same length.

    No matrix of all pairs is built. The best weights are found on a small set
    of assets; one pass over the table then finds the assets that would lower
    the variance most, and they join the set. The same pass bounds how far the
    weights are from the best possible: the search stops once that is proven to
    be at most ``tolerance`` times the variance of equal weights. The set holds
    little more than one asset per date, however many there are.

    Returns ``key, weight, variance`` for every asset, the same variance in all."""
    spark = series.sparkSession
    table = cut_lineage(series.select(key, returns))
    means = table.select(F.posexplode(returns).alias("at", "x")).groupBy("at").agg(F.avg("x").alias("x")).collect()
    result = f"{key} string, weight double, variance double"
    if not means:
        return spark.createDataFrame([], result)
    equal = np.array([r["x"] for r in sorted(means, key=lambda r: r["at"])])
    total = equal - equal.mean()
    allowed = tolerance * (total @ total)
    names, held, weights = [], np.zeros((0, len(equal))), np.zeros(0)
    while True:
        direction = F.array(*(F.lit(float(x)) for x in total))
        product = F.aggregate(F.zip_with(returns, direction, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        lowest = table.select(key, returns, product.alias("product")).orderBy("product", key).limit(ENTRANTS).collect()
        # The square is at most twice this gap above the least one.
        if names and 2 * (total @ total - lowest[0]["product"]) <= allowed:
            break
        new = [r for r in lowest if r[key] not in set(names)]
        if not new:
            break
        fresh = np.array([r[returns] for r in new])
        keep = weights > 0
        names = [n for n, k in zip(names, keep) if k] + [r[key] for r in new]
        held = np.vstack([held[keep], fresh - fresh.mean(1, keepdims=True)])
        weights = np.concatenate([weights[keep], np.zeros(len(new))]) if keep.any() else np.full(len(new), 1 / len(new))
        weights = _best_weights(held, weights, allowed / 20)
        weights /= weights.sum()
        total = weights @ held
    variance = float(total @ total / (len(total) - 1))
    chosen = spark.createDataFrame([(n, float(w)) for n, w in zip(names, weights) if w > 0], f"{key} string, weight double")
    return table.select(key).join(F.broadcast(chosen), key, "left").select(key, F.coalesce("weight", F.lit(0.0)).alias("weight"), F.lit(variance).alias("variance"))
