from pyspark.sql import functions as F

from sparkfold.operators.ordering import global_position, position_within


def test_copies_are_numbered_gaplessly_and_spread(spark):
    # Made-up rows: one row repeated 20,000 times among a few distinct ones.
    hot = spark.range(20_000).select(F.lit(7).alias("k"), F.lit("same").alias("v"))
    rest = spark.range(50).select((F.col("id") * 3).alias("k"), F.lit("other").alias("v"))
    df = hot.unionByName(rest).repartition(8)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        ranked = global_position(df, [F.col("k"), F.col("v")])
        rows = ranked.withColumn("p", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(key, old)
    assert sorted(r["position"] for r in rows) == list(range(1, 20_051))
    by_pos = sorted(rows, key=lambda r: r["position"])
    assert [(r["k"], r["v"]) for r in by_pos] == sorted((r["k"], r["v"]) for r in rows)
    assert len({r["p"] for r in rows if r["k"] == 7}) > 1


def test_positions_within_groups(spark):
    rows = [("a", 3), ("a", 1), ("a", 1), ("b", 2), ("c", 5), ("c", 4)]
    df = spark.createDataFrame(rows, "g string, x int")
    got = sorted(tuple(r) for r in position_within(df, ["g"], [F.col("x")]).collect())
    assert got == [("a", 1, 1), ("a", 1, 2), ("a", 3, 3), ("b", 2, 1), ("c", 4, 1), ("c", 5, 2)]


def test_columns_outside_the_sort_keys_do_not_disturb_the_numbers(spark):
    # Made-up rows: enough for several sort partitions, with a column that is no sort key.
    df = spark.range(150_000).select((F.col("id") % 3).alias("g"), F.hash("id").alias("x"), F.repeat(F.lit("z"), 40).alias("note"))
    whole = global_position(df, [F.col("x")]).agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(whole) == (150_000, 1, 150_000)
    groups = position_within(df, ["g"], [F.col("x")]).groupBy("g").agg(F.count_distinct("position"), F.max("position")).collect()
    assert sorted(tuple(r) for r in groups) == [(g, 50_000, 50_000) for g in range(3)]


def test_a_null_group_is_numbered_too(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 5)], "g string, x int")
    got = {tuple(r) for r in position_within(df, ["g"], [F.col("x")]).collect()}
    assert got == {(None, 1, 1), (None, 2, 2), ("a", 5, 1)}
