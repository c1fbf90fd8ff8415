"""Tolerant parser for tab-separated message lines.

A line is ``id<TAB>user_id<TAB>tweet<TAB>created_at[<TAB>extra...]``.
Trailing empty fields are dropped before counting; at least four fields
must remain and further fields are ignored. The id must be an optional
sign and digits within the 64-bit range, and not zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.functions.cashtags import first_cashtag

MESSAGE_COLUMNS = ["file", "id", "user_id", "tweet", "created_at", "ticker"]

_ID_SHAPE = "^[+-]?[0-9]+\\z"


def classify_messages(lines: DataFrame) -> DataFrame:
    """(file, line) → parsed fields plus ``reason`` (NULL when accepted)."""
    # Filters repeat the expressions of ``reason`` for every line, so these only
    # search for tabs; the fields are split once, for accepted lines.
    # Trimming given characters is slow, and few lines end with a tab.
    line = F.col("line")
    text = F.when(line.endswith("\t"), F.rtrim(line, F.lit("\t"))).otherwise(line)
    fields = F.split(text, "\t", -1)
    id_text = F.substring_index(text, "\t", 1)
    id_num = F.when(id_text.rlike(_ID_SHAPE), id_text.try_cast("bigint"))
    reason = (F.when(F.substring_index(text, "\t", 3) == text, F.lit("few_fields"))
               .when(id_num.isNull(), F.lit("bad_id"))
               .when(id_num == 0, F.lit("zero_id")))
    return lines.select(
        "file", "line",
        id_num.alias("id"),
        F.get(fields, 1).alias("user_id"),
        F.get(fields, 2).alias("tweet"),
        F.get(fields, 3).alias("created_at"),
        reason.alias("reason"),
    )


def accepted_messages(classified: DataFrame) -> DataFrame:
    """Accepted lines as (file, id, user_id, tweet, created_at, ticker)."""
    return (classified.where(F.col("reason").isNull())
            .select("file", "id", "user_id", "tweet", "created_at",
                    first_cashtag(F.col("tweet")).alias("ticker")))


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Rejected lines with their reason: (file, line, reason)."""
    return classified.where(F.col("reason").isNotNull()).select("file", "line", "reason")


def parse_messages(lines: DataFrame) -> DataFrame:
    """Accepted, tagged messages of a (file, line) table."""
    return accepted_messages(classify_messages(lines))
