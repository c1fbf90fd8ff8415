"""Allocations priced at market closes, against a brute-force enumeration."""

import pytest

from sparkfold.plans import allocations
from tests.oracle import duck

SYMBOLS = ("QZX", "VRB", "KLO", "MYT")


def closes_in_cents(root, day_text):
    rows = duck(root).execute(
        "SELECT symbol, close FROM daily_prices WHERE date = ? AND symbol IN (?, ?, ?, ?)",
        [day_text, *SYMBOLS]).fetchall()
    by_symbol = {}
    for s, c in rows:
        by_symbol.setdefault(s, set()).add(c)
    return [round(next(iter(by_symbol[s])) * 100) for s in SYMBOLS]


def brute_force(weights, target, error):
    """Every vector with each amount and each partial sum before the last at
    most the target, and the total within the tolerance."""
    w1, w2, w3, w4 = weights
    out = []
    for k1 in range(target // w1 + 1):
        s1 = w1 * k1
        for k2 in range((target - s1) // w2 + 1):
            s2 = s1 + w2 * k2
            for k3 in range((target - s2) // w3 + 1):
                s3 = s2 + w3 * k3
                for k4 in range(target // w4 + 1):
                    if abs(s3 + w4 * k4 - target) <= error:
                        out.append((k1, k2, k3, k4, (s3 + w4 * k4) / 100.0))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("target,error", [(1000, 1), (5000, 60)])
def test_close_price_allocations_match_brute_force(spark, request, folder, target, error):
    root = request.getfixturevalue(folder)
    got = sorted(tuple(r) for r in allocations.close_price_allocations(
        spark, root, target=target, error=error).collect())
    want = brute_force(closes_in_cents(root, "31-Dec-13"), target * 100, error * 100)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert all(abs(g[4] - w[4]) < 1e-9 for g, w in zip(got, want))


def test_close_price_allocations_without_a_close_are_empty(spark, sf001):
    df = allocations.close_price_allocations(spark, sf001, symbols=("QZX", "VRB", "KLO", "NOPE"))
    assert df.columns == ["k1", "k2", "k3", "k4", "cost"]
    assert df.count() == 0
