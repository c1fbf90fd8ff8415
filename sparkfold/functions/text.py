"""String column functions that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters that separate tokens: space, tab, CR, LF, FF, VT.
WHITESPACE_CLASS = "[ \\t\\r\\n\\f\\x0B]"


def tokens(text: Column) -> Column:
    """Whitespace-separated tokens of ``text``, empty tokens dropped."""
    return F.array_remove(F.split(text, WHITESPACE_CLASS + "+"), "")


def left_pad(text: Column, width: int, fill: str = " ") -> Column:
    """Right-align ``text`` to at least ``width`` characters; never truncates.

    ``lpad`` cuts longer values and ``format_string`` counts UTF-16 units,
    so the padding is computed from the character count instead.
    """
    return F.concat(F.repeat(F.lit(fill), F.greatest(F.lit(0), F.lit(width) - F.char_length(text))), text)


def is_ascii_digits(text: Column) -> Column:
    """True when ``text`` is one or more ASCII digits."""
    return text.rlike("^[0-9]+\\z")


def strip_chars(text: Column, chars: str) -> Column:
    """Remove any of ``chars`` from both ends of ``text``."""
    return F.btrim(text, F.lit(chars))
