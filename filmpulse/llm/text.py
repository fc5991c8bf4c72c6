"""Small Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words and pad lines: space, tab, line feed,
#: vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    ``lower`` does just that for pure ASCII text and is much faster than
    ``translate``, which serves the rest.
    """
    pure = F.octet_length(text) == F.char_length(text)
    return F.when(pure, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def lines_of(text: Column) -> Column:
    """The lines of ``text``, split at line feeds; NULL and empty text are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)
