"""Portfolios equal a plain search, or prove how good they are."""

import itertools
import tempfile
from decimal import Decimal

import numpy as np
import pytest

from sparkfold.operators.portfolio import least_variance
from sparkfold.plans import markets, markets_sql
from tests.oracle import duck


def history(root, year=2013):
    """symbol -> closes on all market dates of the year, from the reference SQL."""
    rows = duck(root).execute(f"SELECT symbol, trade_date, close FROM ({markets_sql.PRICE_HISTORY_SQL}) WHERE year(trade_date) = {year} ORDER BY trade_date").fetchall()
    dates = {d for _, d, _ in rows}
    found = {}
    for symbol, _, close in rows:
        found.setdefault(symbol, []).append(close)
    return {s: np.diff(np.log(c)) for s, c in found.items() if len(c) == len(dates)}


@pytest.mark.parametrize("folder", ["tiny", "sf001", "odd"])
def test_least_variance_is_proven(spark, request, folder):
    root = request.getfixturevalue(folder)
    returns = history(root)
    got = {r.symbol: r for r in markets.minimum_variance_portfolio(spark, root).collect()}
    assert set(got) == set(returns) and len(got) > 3
    names = sorted(got)
    weights = np.array([got[n].weight for n in names])
    s = np.cov(np.array([returns[n] for n in names]))
    assert weights.min() >= 0 and abs(weights.sum() - 1) < 1e-6
    variance, equal = weights @ s @ weights, s.mean()
    assert {round(r.variance / variance, 6) for r in got.values()} == {1.0}
    # Convexity: no weights can be better than this by more than the gap.
    assert 2 * (variance - (s @ weights).min()) <= 0.01 * equal


def test_no_year_no_portfolio(spark, tiny):
    assert markets.minimum_variance_portfolio(spark, tiny, year=1990).collect() == []


def test_constant_and_equal_assets(spark):
    # Made-up returns: one asset never moves, two are the same.
    df = spark.createDataFrame([("a", [0.1, -0.1, 0.2]), ("b", [0.1, -0.1, 0.2]), ("still", [0.01, 0.01, 0.01])], "symbol string, returns array<double>")
    got = {r.symbol: r.weight for r in least_variance(df, "symbol", "returns").collect()}
    assert got["still"] > 0.8 and abs(sum(got.values()) - 1) < 1e-9


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_search_equals_a_plain_one(spark, request, folder):
    root, day, target, error = request.getfixturevalue(folder), "2013-11-20", 900, 20
    symbols = list(markets.PORTFOLIO)
    rows = duck(root).execute(f"SELECT trade_date::VARCHAR, symbol, close FROM ({markets_sql.PRICE_HISTORY_SQL}) "
                              f"WHERE traded AND trade_date BETWEEN '2013-01-01' AND '{day}' AND symbol IN {tuple(symbols)}").fetchall()
    by_date = {}
    for date, symbol, close in rows:
        by_date.setdefault(date, {})[symbol] = close
    shared = [by_date[d] for d in sorted(by_date) if len(by_date[d]) == 4]
    s = np.cov(np.diff(np.log([[c[x] for x in symbols] for c in shared]), axis=0).T)
    prices = [Decimal(str(by_date[day][x])) for x in symbols]
    want = []
    for k in itertools.product(*(range(int(target / p) + 2) for p in prices)):
        amounts = [a * p for a, p in zip(k, prices)]
        if all(a <= target for a in amounts) and all(sum(amounts[:i]) <= target for i in range(1, 4)) and abs(sum(amounts) - target) <= error:
            want.append((*k, float(sum(amounts)), float(np.array(k) @ s @ np.array(k))))
    want.sort(key=lambda r: (r[5], r[:4]))
    out = tempfile.mkdtemp(prefix="run-tsv-") + "/found"
    got = sorted(markets.price_portfolio_search(spark, root, day=day, target=target, error=error, out=out).collect(), key=lambda r: r["rank"])
    assert want and [r["rank"] for r in got] == list(range(1, len(want) + 1))
    assert sorted(tuple(r)[:4] for r in got) == sorted(r[:4] for r in want)
    assert [(r["cost"], r["risk"]) for r in sorted(got, key=tuple)] == [pytest.approx(r[4:], rel=1e-9) for r in sorted(want)]
    lines = [r.value.split("\t") for r in spark.read.text(out).collect()]
    assert sorted(tuple(map(int, line[:4])) for line in lines) == sorted(r[:4] for r in want) and {len(line) for line in lines} == {7}


def test_search_needs_all_four_closes(spark, tiny):
    assert markets.price_portfolio_search(spark, tiny, day="2013-12-25").collect() == []
    assert markets.price_portfolio_search(spark, tiny, symbols=("QZX", "VRB", "KLO", "NONE")).collect() == []
