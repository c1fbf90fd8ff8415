"""Cashtag recognition: a whole token that is '$' plus 1 to 5 letters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkfold.functions.text import WHITESPACE_CLASS

# A cashtag token after upper-casing: '$' followed by 1 to 5 ASCII letters.
CASHTAG_TOKEN = "^\\$[A-Z]{1,5}\\z"

# The same test inside running text: preceded by the start or whitespace and
# followed by whitespace or the end, so '$ABC,' and 'x$ABC' never match. The
# search begins at each '$', which is far quicker than at each space.
_BESIDE = "[^" + WHITESPACE_CLASS[1:]
_CASHTAG = "\\$(?<!" + _BESIDE + "\\$)[A-Z]{1,5}(?!" + _BESIDE + ")"


def first_cashtag(text: Column) -> Column:
    """First whole-token cashtag of the upper-cased text, or NULL.

    Only text with a '$' is searched. The tag stands once in the expression,
    so a filter on it searches once as well.
    """
    return F.when(F.contains(text, F.lit("$")), F.get(cashtag_tokens(text), 0))


def cashtag_tokens(text: Column) -> Column:
    """All cashtag tokens of the upper-cased text, in order, repeats kept."""
    return F.regexp_extract_all(F.upper(text), F.lit(_CASHTAG), F.lit(0))


def is_cashtag(token: Column) -> Column:
    """Whether a token is a cashtag: '$' and 1 to 5 letters."""
    return token.rlike(CASHTAG_TOKEN)
