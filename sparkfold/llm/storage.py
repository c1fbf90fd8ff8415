"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.session import run_dir

#: Folders written within the innermost ``scratch`` block.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to a fresh shared folder and read it back, so later
    steps neither repeat its work nor depend on any one executor. The folder
    stays until the ``scratch`` block around the call ends, if there is one."""
    path = run_dir(table.sparkSession, name)
    written = _written.get()
    if written is not None:
        written.append(path)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stored`` writes within the block when it ends.
    Whatever is built on them must be written by then."""
    outer = _written.set([])
    try:
        yield
    finally:
        paths = _written.get()
        _written.reset(outer)
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        for path in map(hadoop.Path, paths):
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def hashed_sample(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """``size`` rows, or all if there are fewer, chosen by a hash of ``key``.
    Only rows under a bound on the hash, about twice as many as wanted, are
    sorted, so what is gathered does not grow with the number of tasks."""
    chance = F.pmod(F.xxhash64(*key), F.lit(1 << 40))
    bound = int(min(1, 2 * size / max(rows.count(), 1)) * (1 << 40))
    return rows.where(chance < F.lit(bound)).orderBy(chance, *key).limit(size)
