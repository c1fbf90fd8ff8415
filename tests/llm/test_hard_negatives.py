"""Mined negatives equal a comparison of all rows."""

import random

import pytest
from pyspark.sql import functions as F

from sparkfold.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def brute(rows, step, positives=5, negatives=5, low=80, high=100):
    def whole(v):
        return None if v is None or any(x is None or x != x or abs(x) == float("inf") for x in v) else [int(256 * x // 1) for x in v]
    rows = {i: (whole(v), label) for i, v, label, _ in sorted(rows, key=str, reverse=True) if i is not None and label is not None and whole(v) is not None}
    out = []
    for a, (vector, label) in rows.items():
        if a % step:
            continue
        scores = {i: sum(x * y for x, y in zip(vector, v)) for i, (v, _) in rows.items() if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if rows[i][1] == label][:positives]:
            found = [i for i in order if rows[i][1] != label and low * scores[p] <= 100 * scores[i] <= high * scores[p]][:negatives]
            out += [(a, p, r, i, scores[p], scores[i]) for r, i in enumerate(found, 1)]
    return sorted(out)


def made_up(n, width, seed, spread=1.0):
    r = random.Random(seed)
    centres = [[r.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    return [(i, [c + r.gauss(0, spread) for c in centres[i % 4]], r.randrange(3), "x") for i in range(n)]


ODD = [(1000, None, 1, "x"), (1001, [1.0, None], 1, "x"), (1002, [float("nan"), 1.0], 1, "x"), (1003, [float("inf"), 1.0], 1, "x"),
       (1004, [1.0, 1.0], None, "x"), (None, [1.0, 1.0], 1, "x"), (1010, [], 1, "x"), (1020, [0.0] * 9, 2, "x"), (1030, [3.0], 0, "x")]


@pytest.mark.parametrize("rows", [made_up(400, 9, 1), made_up(300, 20, 2, 0.2) + ODD, made_up(60, 3, 3) + [(i, [0.5, 0.5, 0.5], i % 2, "tie") for i in range(100, 140)],
                                  [(i, [1e6 * (1 + i % 3), 1.0], i % 2, "large") for i in range(30)], ODD], ids=["plain", "odd", "ties", "large", "few"])
def test_matches_all_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows, 10)


def test_blocks_and_packs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "PACK_ROWS", 10)
    rows = made_up(500, 5, 4)
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, positives=3, negatives=2, low=50, high=90)
    assert sorted(map(tuple, got.collect())) == brute(rows, 10, 3, 2, 50, 90)


def test_repeated_rows_count_once(spark):
    rows = made_up(80, 4, 5)
    df = spark.createDataFrame(rows + rows[:40], SCHEMA)
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect())) == brute(rows, 10)


def test_no_rows(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
