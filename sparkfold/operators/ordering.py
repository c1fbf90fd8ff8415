"""Total orders and consecutive positions without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task. Here the rows are range-partitioned by the sort keys, each partition
is counted, and a partition's first position is the sum of the counts
before it. Only one row per partition reaches the broadcast side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.session import cut_lineage


def _numbered(df: DataFrame, order_by: list, name: str) -> DataFrame:
    """``df`` sorted and numbered, with its sort partition in ``_pid``.

    The rows are checkpointed after the sort, with their partition and row id
    attached, and both the counts and the numbers come from that one copy: a
    second run of the sort could cut its partitions elsewhere. A row id breaks
    ties, so many copies of one row are split over several sort tasks.
    """
    ordered = df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order_by, F.col("_tie"))
    tagged = cut_lineage(ordered.select(*df.columns, F.spark_partition_id().alias("_pid"),
                                        F.monotonically_increasing_id().alias("_mid")))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *df.columns, "_pid", (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias(name))


def global_position(df: DataFrame, order_by: list, name: str = "position") -> DataFrame:
    """``df`` sorted by ``order_by`` plus a 1-based, gapless ``name`` column.
    Rows come back partition by partition in the sorted order."""
    return _numbered(df, order_by, name).drop("_pid")


def position_within(df: DataFrame, by: list[str], order_by: list, name: str = "position") -> DataFrame:
    """1-based position inside each ``by`` group in the order ``order_by``.

    A group's position is its global position minus that of the group's first
    row. The first rows are joined by group and sort partition, so a group
    holding a large share of the rows is numbered by as many tasks as sorted it.
    """
    ranked = _numbered(df, [*[F.col(c) for c in by], *order_by], "_g")
    first = F.min(F.min("_g")).over(Window.partitionBy(*by))
    starts = ranked.groupBy(*by, "_pid").agg(first.alias("_start")).withColumnsRenamed({c: f"_by_{c}" for c in [*by, "_pid"]})
    same = F.lit(True)
    for c in [*by, "_pid"]:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    return ranked.join(starts, same).select(*df.columns, (F.col("_g") - F.col("_start") + 1).alias(name))
