"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id in ``links`` (``a``, ``b``).

    Alternating star contraction: each round points the larger neighbours of
    an id at its smallest neighbour, then the smaller ones, until every
    component is one star. Minima are combined before each shuffle, and no
    component is ever gathered in one place. Returns ``doc_id, component_id``
    for the ids other than their component's smallest.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(lowest).distinct(), "links")
