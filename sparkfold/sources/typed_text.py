"""Space-separated records typed by position, and numeric vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole-token shapes accepted for the typed columns.
INTEGER_SHAPE = "^[+-]?[0-9]+\\z"
DECIMAL_SHAPE = "^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?\\z"
# A vector field: optional sign, digits with an optional fraction.
NUMBER_FIELD_SHAPE = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\z"

_CASTS = {"string": "string", "text": "string", "int": "int", "number": "int",
          "double": "double", "decimal": "double"}
_SHAPES = {"int": INTEGER_SHAPE, "double": DECIMAL_SHAPE}


def classify_typed_text(lines: DataFrame, columns: list[tuple[str, str]],
                        sep: str = " ") -> DataFrame:
    """Split each line on ``sep``, drop empty tokens and type tokens by position.

    ``columns`` lists (name, type) for the leading tokens; extra tokens are
    ignored. Adds ``reason`` (NULL when every typed token parses)."""
    toks = F.filter(F.split("line", "\\Q" + sep + "\\E", -1), lambda t: t != "")
    typed = []
    bad = F.size(toks) < len(columns)
    for i, (name, kind) in enumerate(columns):
        target = _CASTS[kind]
        tok = F.get(toks, i)
        if target == "string":
            typed.append(tok.alias(name))
            continue
        value = F.when(tok.rlike(_SHAPES[target]), tok.try_cast(target))
        typed.append(value.alias(name))
        bad = bad | value.isNull()
    reason = F.when(F.col("line") == "", F.lit("empty")).when(bad, F.lit("malformed"))
    return lines.select("*", *typed, reason.alias("reason"))


def staff_records(lines: DataFrame) -> DataFrame:
    """(name, age, income) from 'name age income' lines."""
    c = classify_typed_text(lines, [("name", "string"), ("age", "int"), ("income", "double")])
    return c.where(F.col("reason").isNull()).select("name", "age", "income")


def staff_rejects(lines: DataFrame) -> DataFrame:
    """Staff lines that do not parse, with their reason."""
    c = classify_typed_text(lines, [("name", "string"), ("age", "int"), ("income", "double")])
    return c.where(F.col("reason").isNotNull()).select("line", "reason")


def classify_vectors(lines: DataFrame) -> DataFrame:
    """Tab-separated numeric lines → ``vector`` array<double>, ``size`` and
    ``reason`` (NULL when every field, trimmed of spaces, is a number)."""
    fields = F.transform(F.split("line", "\\t", -1), lambda x: F.trim(x))
    ok = F.forall(fields, lambda x: x.rlike(NUMBER_FIELD_SHAPE))
    reason = (F.when(F.col("line") == "", F.lit("empty"))
               .when(~ok, F.lit("not_numeric")))
    return lines.select(
        "line",
        F.transform(fields, lambda x: x.try_cast("double")).alias("vector"),
        F.size(fields).alias("size"),
        reason.alias("reason"),
    )
