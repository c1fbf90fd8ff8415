"""Fixed-width population records.

A record line holds, at one-based positions: 1-4 year, 5-6 state letters,
7-11 county code (state code + county code, zeros kept), 12-13 registry
(ignored), 14 race (1 white, 2 black, other), 15 origin (1 Hispanic),
16 sex (1 male, anything else female), 17-18 age group code with age in
years = 5 * (code - 1), and 19-26 population. Characters after 26 are
ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    name: str
    start: int  # one-based
    length: int
    kind: str  # 'int', 'string' or 'digit'


# The population layout: (name, one-based start, length, kind).
POPULATION_LAYOUT = (
    Field("year", 1, 4, "int"),
    Field("state", 5, 2, "string"),
    Field("fips", 7, 5, "string"),
    Field("race", 14, 1, "digit"),
    Field("origin", 15, 1, "digit"),
    Field("sex", 16, 1, "digit"),
    Field("age_code", 17, 2, "int"),
    Field("population", 19, 8, "int"),
)

RECORD_LENGTH = 26

RECORD_COLUMNS = ["file", "year", "state", "fips", "is_white", "is_black",
                  "is_hispanic", "is_male", "age", "population"]


def _digit_positions_pattern(layout, length: int) -> str:
    """Regex over the first ``length`` characters: digits where numeric
    fields sit, anything elsewhere."""
    mask = ["."] * length
    for f in layout:
        if f.kind in ("int", "digit"):
            for i in range(f.start - 1, f.start - 1 + f.length):
                mask[i] = "[0-9]"
    return "^(?s)" + "".join(mask)


def reject_reason(line: Column, layout=POPULATION_LAYOUT, length: int = RECORD_LENGTH) -> Column:
    """'empty', 'short' or 'not_digits' for a line the decoder rejects, else NULL."""
    n = F.char_length(line)
    ok = F.substring(line, 1, length).rlike(_digit_positions_pattern(layout, length))
    return (F.when(n == 0, F.lit("empty"))
             .when(n < length, F.lit("short"))
             .when(~ok, F.lit("not_digits")))


def _slice(line: Column, f: Field) -> Column:
    return F.substring(line, f.start, f.length)


def classify_lines(lines: DataFrame, layout=POPULATION_LAYOUT) -> DataFrame:
    """Add ``reason`` (NULL for a valid line) to a (file, line) table."""
    return lines.withColumn("reason", reject_reason(F.col("line"), layout))


def decode_records(classified: DataFrame, layout=POPULATION_LAYOUT) -> DataFrame:
    """Typed population records from the valid lines of ``classified``."""
    fields = {f.name: _slice(F.col("line"), f) for f in layout}
    return (classified.where(F.col("reason").isNull())
            .select(
                "file",
                fields["year"].cast("int").alias("year"),
                fields["state"].alias("state"),
                fields["fips"].alias("fips"),
                (fields["race"] == "1").alias("is_white"),
                (fields["race"] == "2").alias("is_black"),
                (fields["origin"] == "1").alias("is_hispanic"),
                (fields["sex"] == "1").alias("is_male"),
                ((fields["age_code"].cast("int") - 1) * 5).alias("age"),
                fields["population"].cast("int").alias("population"),
            ))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: (file, line, reason) of every rejected line."""
    return classified.where(F.col("reason").isNotNull()).select("file", "line", "reason")


def read_population(lines: DataFrame) -> DataFrame:
    """Decoded records of a (file, line) table; invalid lines are dropped."""
    return decode_records(classify_lines(lines))
