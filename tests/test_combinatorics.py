"""Generated tables against brute force and the known answers."""

import itertools
import math

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from sparkfold.operators.combinatorics import (combinations, permutations, pythagorean_triples,
                                               stepped_values, weighted_sum)
from sparkfold.operators.ordering import global_position
from sparkfold.operators.risk import quadratic_risk, rank_by_risk


def items(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v string")


def test_combinations_by_position(spark):
    got = sorted(tuple(r) for r in combinations(items(spark, ["a", "a", "b"]), "v", 2, order="id").collect())
    assert got == [("a", "a"), ("a", "b"), ("a", "b")]


def test_combination_and_permutation_counts(spark):
    nums = spark.range(1, 11).select(F.col("id").cast("int").alias("n"))
    assert combinations(nums, "n", 2).count() == 45
    assert combinations(nums, "n", 11).count() == 0
    assert permutations(nums, "n", 3).count() == 720
    assert permutations(nums, "n", 11).count() == 0
    with pytest.raises(ValueError):
        combinations(nums, "n", 0)
    got = sorted(tuple(r) for r in combinations(nums, "n", 3).collect())
    assert got == list(itertools.combinations(range(1, 11), 3))
    got = sorted(tuple(r) for r in permutations(nums, "n", 2).collect())
    assert got == sorted(itertools.permutations(range(1, 11), 2))


def brute_weighted(weights, target, error, complete, positive):
    cap = target + error if complete else target
    lo = 1 if positive else 0
    out = []
    ranges = [range(lo, int(cap // w) + 1) for w in weights]
    for ks in itertools.product(*ranges):
        amounts = [w * k for w, k in zip(weights, ks)]
        partial = list(itertools.accumulate(amounts))
        if any(a > cap for a in amounts) or any(p > cap for p in partial[:-1]):
            continue
        if abs(partial[-1] - target) <= error:
            out.append(ks)
    return sorted(out)


def test_weighted_sum_known_answers(spark):
    base = weighted_sum(spark, (27, 64, 41, 52), 1000, 1)
    rows = sorted(tuple(r) for r in base.collect())
    assert len(rows) == 169 and rows[0] == (0, 0, 13, 9) and rows[-1] == (37, 0, 0, 0)
    costs = [27 * a + 64 * b + 41 * c + 52 * d for a, b, c, d in rows]
    assert (costs.count(999), costs.count(1000), costs.count(1001)) == (59, 59, 51)
    full = sorted(tuple(r) for r in weighted_sum(spark, (27, 64, 41, 52), 1000, 1, complete=True).collect())
    assert len(full) == 177
    assert sorted(set(full) - set(rows)) == [(0, 15, 1, 0), (5, 2, 18, 0), (7, 5, 12, 0), (9, 8, 6, 0),
                                            (11, 11, 0, 0), (18, 1, 11, 0), (20, 4, 5, 0), (31, 0, 4, 0)]
    assert weighted_sum(spark, (27, 64, 41, 52), 1000, 1, positive=True).count() == 101
    assert weighted_sum(spark, (2, 3, 5), 23, 1).count() == 34
    assert weighted_sum(spark, (2, 3, 5), 23, 1, complete=True).count() == 39
    assert [tuple(r) for r in weighted_sum(spark, (23.3,), 46.6, 0).collect()] == [(2,)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(1, 9), min_size=1, max_size=3), st.integers(0, 25), st.integers(0, 3),
       st.booleans(), st.booleans())
def test_weighted_sum_matches_brute_force(spark, weights, target, error, complete, positive):
    got = sorted(tuple(r) for r in weighted_sum(spark, weights, target, error, complete, positive).collect())
    assert got == brute_weighted(weights, target, error, complete, positive)


def test_pythagorean_triples_1_to_100(spark):
    vals = spark.range(1, 101).select(F.col("id").alias("v"))
    got = sorted(tuple(r) for r in pythagorean_triples(vals, "v").collect())
    want = sorted((x, y, z) for x in range(1, 101) for y in range(1, 101) for z in range(1, 101)
                  if x * x + y * y == z * z)
    assert len(got) == 104 and got == want


def test_pythagorean_triples_sparse_candidates(spark):
    cand = [0, -3, 3, 4, 5, 6, 8, 10, 20, 21, 29, 99, 101]
    vals = spark.createDataFrame([(c,) for c in cand], "v long")
    got = sorted(tuple(r) for r in pythagorean_triples(vals, "v").collect())
    pos = [c for c in cand if c >= 1]
    assert got == sorted((x, y, z) for x in pos for y in pos for z in pos if x * x + y * y == z * z)


def test_stepped_values(spark):
    df = spark.createDataFrame([(1, 1000.0), (2, None), (3, float("nan")), (4, -1.0), (5, float("inf"))],
                               "p long, price double")
    rows = stepped_values(df, "price", 0.0, 23.3).collect()
    assert len(rows) == 43 and {r["p"] for r in rows} == {1}
    assert abs(max(r["value"] for r in rows) - 978.6) < 1e-9


def test_risk_ranking(spark):
    alloc = weighted_sum(spark, (27, 64, 41, 52), 1000, 1)
    cols = ["k1", "k2", "k3", "k4"]
    scored = alloc.withColumn("risk", quadratic_risk([F.col(c).cast("double") for c in cols]))
    ranked = rank_by_risk(scored, cols).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 170))
    assert tuple(ranked[0])[:4] == (1, 0, 6, 14) and math.isclose(ranked[0]["risk"], 56.776)
    assert tuple(ranked[1])[:4] == (4, 0, 4, 14) and math.isclose(ranked[1]["risk"], 56.824)
    assert tuple(ranked[2])[:4] == (2, 1, 5, 13) and math.isclose(ranked[2]["risk"], 57.544)
    assert tuple(ranked[-1])[:4] == (37, 0, 0, 0) and math.isclose(ranked[-1]["risk"], 613.312)


def test_global_position_is_gapless_after_repartition(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(13)
    got = global_position(df, [F.col("v")]).collect()
    assert [r["position"] for r in got] == list(range(1, 5001))
    assert [r["v"] for r in got] == sorted(r["v"] for r in got)


def test_selections_within_groups(spark):
    import itertools

    from sparkfold.operators.combinatorics import combinations, permutations

    # Made-up items: equal values at different positions, a NULL group and a group smaller than k.
    rows = [("a", 1, 30), ("a", 2, 10), ("a", 3, 10), ("a", 4, 20), ("b", 5, 7), ("b", 6, 8), ("b", 7, 9),
            (None, 8, 1), (None, 9, 2), ("c", 10, 5)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    groups = {}
    for g, i, v in sorted(rows, key=lambda r: r[1]):
        groups.setdefault(g, []).append(v)

    def key(t):
        return (t[0] or "", t[1:])

    for k in (1, 2, 3):
        want_c = sorted(((g, *c) for g, vs in groups.items() for c in itertools.combinations(vs, k)), key=key)
        got_c = sorted((tuple(r) for r in combinations(df, "v", k, order="id", by=["g"]).collect()), key=key)
        assert got_c == want_c, k
        want_p = sorted(((g, *p) for g, vs in groups.items() for p in itertools.permutations(vs, k)), key=key)
        got_p = sorted((tuple(r) for r in permutations(df, "v", k, order="id", by=["g"]).collect()), key=key)
        assert got_p == want_p, k
