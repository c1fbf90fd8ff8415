"""Mix the sources of a corpus to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.llm.storage import stored

#: Documents of a source that one window adds up in order.
RUN_ROWS = 10_000

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Add ``target`` to rows of ``source`` and ``source_size``.

    Sources in code-point order, null last, get ``weights`` in turn and divide
    ``share`` times the total size by weight. No target exceeds ``repeats``
    times its source; what is left over goes to the others by weight. Sorted by
    how soon they fill up, the full sources come first, so one pass finds them.
    """
    cap, weight = F.col("source_size") * F.lit(float(repeats)), F.col("weight")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    by_fill = Window.orderBy(cap / weight, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()

    def rest(total: Column, used: Column) -> Column:
        return total - F.coalesce(used, F.lit(0.0))

    level = rest(F.lit(share) * F.sum("source_size").over(everything), F.sum(cap).over(by_fill)) / rest(F.sum(weight).over(everything), F.sum(weight).over(by_fill))
    full = F.col("full")
    left = rest(F.lit(share) * F.sum("source_size").over(everything), F.sum(F.when(full, cap)).over(everything))
    return (sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int") + 1))
            .withColumn("full", level * weight >= cap)
            .withColumn("target", F.when(full, cap).otherwise(left * F.try_divide(weight, F.sum(F.when(~full, weight)).over(everything))))
            .select("source", "source_size", "documents", "target"))


def closing_time(served: DataFrame, budget: float) -> float:
    """The time of the first copy that exceeds the budget when the copies of
    all sources stand in one order by time; infinite if they all fit in.

    ``served`` has the ``size`` of each document and the ``times`` of its
    copies. Copies are sorted into ranges of time, whose sums tell in which one
    the budget ends; only that range is added up copy by copy."""
    copies = served.select("size", F.explode("times").alias("time"))
    ranges = served.count() // RUN_ROWS + 1
    sums = (copies.groupBy(F.floor(F.col("time") * ranges).alias("range")).agg(F.sum("size").alias("words"))
            .withColumn("total", F.sum("words").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0))))
    last = sums.where(F.col("total") > budget).orderBy("range").first()
    if last is None:
        return float("inf")
    total = F.sum("size").over(Window.orderBy("time", "size").rowsBetween(Window.unboundedPreceding, 0)) + (last.total - last.words)
    return copies.where(F.floor(F.col("time") * ranges) == last.range).withColumn("total", total).where(F.col("total") > budget).agg(F.min("time")).first()[0]


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 17, carried: Sequence[str] = ()) -> DataFrame:
    """Decide how often each document enters a mix of weighted sources.

    Documents are shuffled within their source by a hash. Each copy is served
    at a virtual time: the source's words up to the copy's middle, divided by
    the source's target, so all sources near their targets together. The copies
    of all sources are sorted by time, and those beyond the total budget are cut
    off. Running totals come from ranges of about 10,000 documents, so a source
    with most of the rows is spread over many tasks.

    Returns per row ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``copies``, ``taken`` (words of all copies) and ``times`` (the virtual time
    of each copy; order the mix by it). A null text has size 0; size-0
    documents enter no mix. Null sources form one source. Equal rows are
    documents of their own; ``carried`` names further columns to return, such
    as one that tells equal rows apart.
    """
    sized = stored(documents.select(F.col("doc_id").cast("long"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *carried)
                   .withColumn("turn", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30))), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sources, weights, share, repeats).withColumnRenamed("source", "name")
    placed = (sized.join(targets, F.col("source").eqNullSafe(F.col("name")))
              .withColumn("run", F.floor(F.col("turn") * F.ceil(F.col("documents") / RUN_ROWS) / (1 << 30))))
    runs = (placed.groupBy("name", "run").agg(F.sum("size").alias("run_size"))
            .select(F.col("name").alias("run_source"), F.col("run").alias("run_number"),
                    F.coalesce(F.sum("run_size").over(Window.partitionBy("name").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    within = F.sum("size").over(Window.partitionBy("source", "run").orderBy("turn", "doc_id", "size", *carried).rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("before") + F.col("within") - F.col("size") / 2
    times = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda copy: F.try_divide(copy * F.col("source_size") + middle, F.col("target")))
    served = stored(placed.withColumn("within", within)
                    .join(runs, F.col("source").eqNullSafe(F.col("run_source")) & (F.col("run") == F.col("run_number")))
                    .withColumn("times", F.when(F.col("size") > 0, times).otherwise(F.array().cast("array<double>")))
                    .select("doc_id", "size", "source_size", "target", "times", *carried), "served")
    end = closing_time(served, targets.agg(F.sum("target")).first()[0] or 0.0)
    return (served.withColumn("times", F.filter("times", lambda t: t < end))
            .withColumn("copies", F.size("times"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"), "times", *carried))
