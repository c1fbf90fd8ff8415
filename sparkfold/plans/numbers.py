"""Combinatorial tables over keys read from tables: selections of nation
keys, stepped ranges per part and Pythagorean triples of part keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfold import tables
from sparkfold.operators.combinatorics import (combinations, permutations,
                                               pythagorean_triples as triples, stepped_values)
from sparkfold.sources.text import write_tsv


def number_combinations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """All ``k``-element selections of the nation keys, each in increasing order."""
    return combinations(tables.load(spark, root, "nation"), "n_nationkey", k)


def number_permutations(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """All ordered ``k``-element selections of different nation keys."""
    return permutations(tables.load(spark, root, "nation"), "n_nationkey", k)


def number_range(spark: SparkSession, root: str, start: float = 0.0, step: float = 23.3) -> DataFrame:
    """Per part, values from ``start`` in steps of ``step`` up to its retail price inclusive."""
    parts = tables.load(spark, root, "part").select("p_partkey", "p_retailprice")
    return stepped_values(parts, "p_retailprice", start, step).select("p_partkey", "i", "value")


def pythagorean_triples(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All (x, y, z) of part keys with x² + y² = z², both orders of x and y; optionally written."""
    result = triples(tables.load(spark, root, "part"), "p_partkey")
    if out:
        write_tsv(result, out)
    return result
