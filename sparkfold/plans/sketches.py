"""Frequency-sketch jobs over the numeric user ids of parsed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators.sketch import SketchParams, cms_build, cms_cells, cms_estimate, cms_merge_parts, params_text
from sparkfold.operators.sketch import CountMinSketch
from sparkfold.plans.messages import messages

DEFAULT_PARAMS = SketchParams(eps=0.01, probability=90, seed=1)


def user_items(msgs: DataFrame) -> DataFrame:
    """The user id of every parsed message as a 64-bit number; empty or
    non-digit ids are skipped."""
    uid = F.when(F.col("user_id").rlike("^[0-9]+\\z"), F.col("user_id").try_cast("bigint"))
    return msgs.select(uid.alias("user_id"), F.col("file")).where(F.col("user_id").isNotNull())


def user_sketch(spark: SparkSession, root: str, params: SketchParams = DEFAULT_PARAMS) -> CountMinSketch:
    """The Count-Min sketch of the numeric user ids of all parsed messages."""
    return cms_build(user_items(messages(spark, root)), "user_id", params)


def user_sketch_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cells of the user-id sketch; with ``out`` written as parquet, the
    parameters kept in the schema metadata."""
    cells = user_sketch(spark, root).cells
    if out:
        cells.write.mode("overwrite").parquet(out)
    return cells


def sketch_merge(spark: SparkSession, root: str, params: SketchParams = DEFAULT_PARAMS) -> DataFrame:
    """Sketches built per day of files, then merged. One pass builds the
    cells of every day's sketch at once (at most days x depth x width rows), and the merge adds them cell by cell, however many days
    there are."""
    items = user_items(messages(spark, root)).withColumn("day", F.substring_index("file", "/", 1))
    per_day = cms_cells(items, "user_id", params, by=["day"]).withColumn("params", F.lit(params_text(params)))
    return cms_merge_parts(per_day, params, "day").cells


def _actual_counts(spark: SparkSession, root: str) -> DataFrame:
    return user_items(messages(spark, root)).groupBy("user_id").agg(F.count(F.lit(1)).alias("actual"))


def _counted_sketch(spark: SparkSession, root: str, params: SketchParams = DEFAULT_PARAMS):
    """(per-user counts, sketch built from them). The messages are scanned
    and shuffled once; the sketch is derived from the per-user table, which
    gives the same cells as building it from the items."""
    counts = _actual_counts(spark, root)
    return counts, cms_build(counts, "user_id", params, weight="actual")


def user_frequency_estimate(spark: SparkSession, root: str) -> DataFrame:
    # Estimating over the full counts keeps this side identical to the one
    # the sketch is built from, so adaptive execution reuses its shuffle.
    """Each user's estimated message count from the sketch."""
    counts, sk = _counted_sketch(spark, root)
    return cms_estimate(sk, counts, "user_id").select("user_id", "estimate")


def sketch_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Each user's estimated message count beside the true count."""
    counts, sk = _counted_sketch(spark, root)
    return cms_estimate(sk, counts, "user_id").select("user_id", "estimate", "actual")


def heavy_hitter_users(spark: SparkSession, root: str, phi: float = 0.05) -> DataFrame:
    """Users whose estimated count is at least ``phi`` of all items. N, the
    sum of one row's cells, is a scalar subquery of the same plan."""
    counts, sk = _counted_sketch(spark, root)
    n = sk.cells.where(F.col("row") == 0).agg(F.coalesce(F.sum("count"), F.lit(0))).scalar()
    est = cms_estimate(sk, counts, "user_id")
    return est.where(F.col("estimate") >= F.lit(phi) * n).select("user_id", "estimate")
