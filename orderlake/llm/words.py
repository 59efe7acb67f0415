"""Words of a text as column expressions: what stands between ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"


def words(text: Column) -> Column:
    """The array of words; empty for a null text or one without words."""
    parts = F.split(text, f"[{SPACE}]+")
    # white space at either end leaves an empty first or last part
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")
