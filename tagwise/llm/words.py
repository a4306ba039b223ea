"""Words of a text: the longest stretches without ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8, split at space, tab, newline, vertical tab, form feed and return."""
    return text.encode().split() if text else []
