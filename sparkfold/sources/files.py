"""Readers over text files, for data kept as files rather than tables.

Each reader takes one path or a list of paths (files, folders or globs),
reads them as (file, line) rows with :func:`read_lines` and applies the same
parsing as the table-based jobs, so a folder of raw files and a table of
their lines give the same rows. Lines a parser rejects are left out; the
``classify_*`` functions of each source module expose them with a reason.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.sources import census, messages
from sparkfold.sources.census import POPULATION_LAYOUT, RECORD_LENGTH, Field
from sparkfold.sources.lookup import county_lookup
from sparkfold.sources.text import read_lines
from sparkfold.sources.typed_text import classify_typed_text, classify_vectors

Paths = str | list[str]


def read_fixed_width(spark: SparkSession, paths: Paths, layout: tuple[Field, ...] = POPULATION_LAYOUT,
                     length: int = RECORD_LENGTH) -> DataFrame:
    """(file, one column per field) of every line at least ``length``
    characters long whose numeric positions hold digits. 'int' fields are
    integers, 'string' and 'digit' fields text."""
    lines = read_lines(spark, paths)
    ok = lines.where(census.reject_reason(F.col("line"), layout, length).isNull())
    cols = []
    for f in layout:
        text = F.substring(F.col("line"), f.start, f.length)
        cols.append((text.cast("int") if f.kind == "int" else text).alias(f.name))
    return ok.select("file", *cols)


def read_population(spark: SparkSession, paths: Paths) -> DataFrame:
    """Decoded population records of fixed-width census files."""
    return census.read_population(read_lines(spark, paths))


def read_lookup(spark: SparkSession, paths: Paths,
                columns: tuple[str, ...] = ("state", "county", "state_code", "county_code"),
                key_parts: tuple[str, ...] = ("state_code", "county_code"), key: str = "fips") -> DataFrame:
    """(state, county, key) from comma-separated lookup lines: fields by
    position, no quoting, the key made of ``key_parts`` concatenated as
    written. Lines with fewer fields than ``columns`` are left out."""
    fields = F.split(F.col("line"), ",", -1)
    rows = read_lines(spark, paths).where(F.size(fields) >= len(columns))
    named = rows.select(*[F.get(fields, i).alias(c) for i, c in enumerate(columns)])
    return county_lookup(named, key_parts, key)


def read_typed_text(spark: SparkSession, paths: Paths, columns: list[tuple[str, str]],
                    sep: str = " ") -> DataFrame:
    """Columns typed by position from ``sep``-separated lines (empty tokens
    dropped, extra tokens ignored); lines whose typed tokens do not parse
    are left out."""
    c = classify_typed_text(read_lines(spark, paths), columns, sep)
    return c.where(F.col("reason").isNull()).select(*[n for n, _ in columns])


def read_messages(spark: SparkSession, paths: Paths) -> DataFrame:
    """Parsed, cashtag-tagged messages of tab-separated message files."""
    return messages.parse_messages(read_lines(spark, paths))


def read_vectors(spark: SparkSession, paths: Paths) -> DataFrame:
    """(line, vector, size) of every fully numeric tab-separated line."""
    c = classify_vectors(read_lines(spark, paths))
    return c.where(F.col("reason").isNull()).select("line", "vector", "size")


def range_source(spark: SparkSession, name: str, start, stop, step=1) -> DataFrame:
    """One column ``name`` of start, start + step, ... up to ``stop``
    inclusive. Whole-number bounds and step give a bigint column made by
    ``spark.range``; otherwise values are start + i * step as doubles, with
    the count worked out in exact decimal arithmetic."""
    if step <= 0:
        raise ValueError("step must be positive")
    if all(isinstance(v, int) for v in (start, stop, step)):
        return spark.range(start, stop + 1, step).select(F.col("id").alias(name))
    d_start, d_stop, d_step = (Decimal(str(v)) for v in (start, stop, step))
    if d_stop < d_start:
        return spark.range(0).select(F.col("id").cast("double").alias(name))
    n = int((d_stop - d_start) // d_step)
    return spark.range(n + 1).select(
        (F.lit(float(d_start)) + F.col("id") * F.lit(float(d_step))).alias(name))
