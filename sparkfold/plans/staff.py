"""Employee record jobs over space-separated ``staff_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold import tables
from sparkfold.sources.text import write_tsv
from sparkfold.sources.typed_text import classify_typed_text, staff_records, staff_rejects


def staff_lines(spark: SparkSession, root: str) -> DataFrame:
    """The ``staff_lines`` table as stored."""
    return tables.load(spark, root, "staff_lines")


def staff_ingest(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """(name, age, income) of each valid line; rejects optionally written."""
    lines = staff_lines(spark, root)
    if rejects:
        staff_rejects(lines).write.mode("overwrite").parquet(rejects)
    return staff_records(lines)


STAFF_COLUMNS = [("name", "string"), ("age", "int"), ("income", "double")]


def apply_steps(df: DataFrame, steps) -> DataFrame:
    """Apply record-script steps in order, each one plain DataFrame call:

    * ``("where", condition)``: keep rows passing a Column or SQL condition;
      chained conditions conjoin;
    * ``("add", name, expression)``: add or replace a column;
    * ``("drop", name, ...)``: remove columns;
    * ``("keep", name, ...)``: keep and order columns.

    Expressions may be Columns or SQL expression strings, so a caller's own
    ``udf`` or ``pandas_udf`` can be used as well."""
    def as_col(e):
        return F.expr(e) if isinstance(e, str) else e
    for step in steps:
        verb, *args = step
        if verb == "where":
            df = df.where(as_col(args[0]))
        elif verb == "add":
            df = df.withColumn(args[0], as_col(args[1]))
        elif verb == "drop":
            df = df.drop(*args)
        elif verb == "keep":
            df = df.select(*args)
        else:
            raise ValueError(f"unknown step {verb!r}")
    return df


def record_script(lines: DataFrame, columns: list[tuple[str, str]], steps,
                  out: str | None = None, rejects: str | None = None) -> DataFrame:
    """Load space-separated lines typed by position, apply ``steps`` and
    optionally save the result as headerless tab-separated text. Lines whose
    typed tokens do not parse are left out (and written to ``rejects``)."""
    c = classify_typed_text(lines, columns)
    if rejects:
        c.where(F.col("reason").isNotNull()).select("line", "reason").write.mode("overwrite").parquet(rejects)
    result = apply_steps(c.where(F.col("reason").isNull()).select(*[n for n, _ in columns]), steps)
    if out:
        write_tsv(result, out)
    return result


def staff_income_script(spark: SparkSession, root: str, out: str | None = None,
                        rejects: str | None = None, low: int = 20, high: int = 27) -> DataFrame:
    """Load, keep low < age < high, derive newincome = income * 1.1 +
    (age - low) * 100, keep (name, newincome) and save."""
    steps = [
        ("where", F.col("age") > low),
        ("where", F.col("age") < high),
        ("add", "newincome", F.col("income") * F.lit(1.1) + (F.col("age") - low) * F.lit(100.0)),
        ("drop", "age"),
        ("drop", "income"),
    ]
    return record_script(staff_lines(spark, root), STAFF_COLUMNS, steps, out=out, rejects=rejects)


def map_to(spark: SparkSession, root: str) -> DataFrame:
    """Each record replaced by name, 'name age' and monthly income."""
    return staff_ingest(spark, root).select(
        "name",
        F.concat_ws(" ", F.col("name"), F.col("age").cast("string")).alias("label"),
        (F.col("income") / F.lit(12.0)).alias("monthly"))
