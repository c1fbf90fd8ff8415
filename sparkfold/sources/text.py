"""Line-oriented text sources and headerless tab-separated sinks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# No quoting, no escaping, no trimming; only a line feed ends a line.
TSV_READ_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "quote": "",
    "escape": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "lineSep": "\n",
}


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of one or many text files: (file, line)."""
    return (spark.read.option("lineSep", "\n").text(paths)
            .select(F.input_file_name().alias("file"), F.col("value").alias("line")))


def select_files(lines: DataFrame, files: Iterable[str] | None = None,
                 prefixes: Iterable[str] | None = None) -> DataFrame:
    """Rows of a (file, line) table whose file is in ``files`` or starts with
    one of ``prefixes``; both filters reach the parquet scan."""
    cond: Column | None = None
    if files is not None:
        cond = F.col("file").isin(list(files))
    if prefixes is not None:
        for p in prefixes:
            c = F.col("file").startswith(p)
            cond = c if cond is None else cond | c
    return lines if cond is None else lines.where(cond)


def read_tsv(spark: SparkSession, paths: str | list[str], schema: StructType | str) -> DataFrame:
    """Headerless tab-separated files with declared column names and types."""
    return spark.read.schema(schema).options(**TSV_READ_OPTIONS).csv(paths)


def write_tsv(df: DataFrame, path: str, order_by: list | None = None,
              single_file: bool = False, mode: str = "overwrite") -> None:
    """Write ``df`` as headerless, unquoted tab-separated text.

    With ``order_by`` the part files are written from a range-partitioned
    sort, so reading them in name order gives the total order. Each row's
    values are joined by tabs exactly as they are, so a carriage return stays
    part of its value. Values holding a tab or line feed cannot be represented;
    NULL and the empty string are both written as nothing.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    fields = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in out.columns]
    out.select(F.concat_ws("\t", *fields).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def write_by_key(df: DataFrame, path: str, key: str, line: str, mode: str = "overwrite") -> None:
    """Write the ``line`` column into one folder per value of ``key``
    (``<path>/<key>=<value>/``).

    The rows are rebalanced by key: adaptive execution coalesces small keys
    into few files and splits a key holding a large share of the rows over
    several tasks, so a hot key is never written by a single task.
    """
    (df.select(key, line).hint("rebalance", key)
       .write.mode(mode).partitionBy(key).text(path))
