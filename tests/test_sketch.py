"""Count-Min sketch laws: row sums, no undercount, the error bound, merge."""

import pytest
from pyspark.sql import functions as F

from sparkfold.operators.sketch import SketchParams, bucket_columns, cms_build, cms_estimate, cms_merge


def keyed(spark):
    """Key k in 0..99 occurs 100 - k times: 5,050 items."""
    rows = [(k,) for k in range(100) for _ in range(100 - k)]
    return spark.createDataFrame(rows, "key long")


def test_parameters():
    p = SketchParams()
    assert (p.width, p.depth) == (272, 3)
    with pytest.raises(ValueError):
        SketchParams(probability=100)


def test_build_laws_and_estimate(spark):
    items = keyed(spark)
    sk = cms_build(items, "key")
    sums = {r["row"]: r["s"] for r in sk.cells.groupBy("row").agg(F.sum("count").alias("s")).collect()}
    assert sums == {0: 5050, 1: 5050, 2: 5050}
    assert "count_min_sketch" in sk.cells.schema["count"].metadata
    actual = items.groupBy("key").agg(F.count(F.lit(1)).alias("actual"))
    est = {r["key"]: (r["estimate"], r["actual"]) for r in cms_estimate(sk, actual, "key").collect()}
    assert all(e >= a for e, a in est.values())
    assert est[34][1] == 66 and est[34][0] >= 66
    over = sum(1 for e, a in est.values() if e > a + 0.01 * 5050)
    assert over <= 20


def test_merge_equals_whole_and_rejects_mismatch(spark):
    items = keyed(spark).withColumn("part", F.col("key") % 3)
    whole = cms_build(items, "key")
    parts = [cms_build(items.where(F.col("part") == i), "key") for i in range(3)]
    merged = cms_merge(*parts)
    a = sorted(tuple(r) for r in merged.cells.collect())
    b = sorted(tuple(r) for r in whole.cells.collect())
    assert a == b
    empty = cms_merge(params=SketchParams())
    assert sorted(tuple(r) for r in cms_merge(whole, empty).cells.collect()) == b
    with pytest.raises(ValueError):
        cms_merge(whole, cms_build(items, "key", SketchParams(seed=2)))


def test_sketch_of_counts_equals_sketch_of_items(spark):
    items = keyed(spark)
    counts = items.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    a = sorted(tuple(r) for r in cms_build(items, "key").cells.collect())
    b = sorted(tuple(r) for r in cms_build(counts, "key", weight="n").cells.collect())
    assert a == b


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_user_sketch_queries_match_item_sketch(spark, request, folder):
    from sparkfold.plans import sketches
    from sparkfold.plans.messages import messages

    root = request.getfixturevalue(folder)
    items = sketches.user_items(messages(spark, root))
    sk = cms_build(items, "user_id", sketches.DEFAULT_PARAMS)
    cells = {(r["row"], r["bucket"]): r["count"] for r in sk.cells.collect()}
    n = sum(c for (row, _), c in cells.items() if row == 0)
    actual = {r["user_id"]: r["n"] for r in items.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    buckets = {r["user_id"]: r["b"] for r in items.select(
        "user_id", bucket_columns(F.col("user_id"), sketches.DEFAULT_PARAMS).alias("b")).distinct().collect()}
    brute = {u: min(cells.get((i, b), 0) for i, b in enumerate(bs)) for u, bs in buckets.items()}

    acc = {r["user_id"]: (r["estimate"], r["actual"]) for r in sketches.sketch_accuracy(spark, root).collect()}
    assert acc == {u: (brute[u], actual[u]) for u in actual}
    est = {r["user_id"]: r["estimate"] for r in sketches.user_frequency_estimate(spark, root).collect()}
    assert est == brute
    heavy = {r["user_id"] for r in sketches.heavy_hitter_users(spark, root).collect()}
    assert heavy == {u for u, e in brute.items() if e >= 0.05 * n}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_per_day_merge_equals_whole_sketch(spark, request, folder):
    from sparkfold.plans import sketches

    root = request.getfixturevalue(folder)
    merged = sorted(tuple(r) for r in sketches.sketch_merge(spark, root).collect())
    whole = sorted(tuple(r) for r in sketches.user_sketch_build(spark, root).collect())
    assert merged == whole
    assert all(c > 0 for _, _, c in merged)


def test_merging_a_table_of_sketches_equals_merging_the_list(spark):
    from sparkfold.operators.sketch import cms_cells, cms_merge_parts, params_text

    items = keyed(spark).withColumn("part", F.col("key") % 4)
    p = SketchParams()
    table = cms_cells(items, "key", p, by=["part"]).withColumn("params", F.lit(params_text(p)))
    merged = cms_merge_parts(table, p, "part")
    listed = cms_merge(*[cms_build(items.where(F.col("part") == i), "key") for i in range(4)])
    whole = cms_build(items, "key")
    rows = lambda sk: sorted(tuple(r) for r in sk.cells.collect())
    assert rows(merged) == rows(listed) == rows(whole)
    assert "count_min_sketch" in merged.cells.schema["count"].metadata
    with pytest.raises(Exception, match="cannot merge sketches"):
        cms_merge_parts(table, SketchParams(seed=5), "part").cells.collect()
