import pytest
from pyspark.sql import functions as F

from sparkfold.plans.staff import apply_steps, record_script


def test_steps_run_in_order_with_columns_and_sql(spark):
    # Made-up employee lines, with a malformed age and extra spaces.
    lines = spark.createDataFrame(
        [("ann 22 1000",), ("bob  30 2000",), ("cy x 5",), ("dee 25 3000 extra",), ("",)], "line string")
    cols = [("name", "string"), ("age", "int"), ("income", "double")]
    steps = [("where", "age < 28"), ("add", "bonus", F.col("income") * 2), ("keep", "bonus", "name")]
    got = sorted(record_script(lines, cols, steps).collect())
    assert [tuple(r) for r in got] == [(2000.0, "ann"), (6000.0, "dee")]


def test_chained_filters_conjoin_and_drop(spark):
    df = spark.createDataFrame([(1, 5), (2, 6), (3, 7)], "a int, b int")
    out = apply_steps(df, [("where", F.col("a") > 1), ("where", "b < 7"), ("drop", "b")])
    assert [tuple(r) for r in out.collect()] == [(2,)]


def test_unknown_step_is_refused(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        apply_steps(df, [("explode", "a")])
