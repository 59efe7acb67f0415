"""Order, line and product ids: GUID text, compared without case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hyphenated 8-4-4-4-12 hex, lower case (the canonical stored form).
GUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
# The same, either case, as accepted in submitted JSON.
GUID_ANY_CASE_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
# The id a line or product gets when the sender leaves it out.
ZERO_GUID = "00000000-0000-0000-0000-000000000000"


def id_key(c: Column | str) -> Column:
    """Join key for an id column: ids match ignoring case."""
    return F.lower(F.col(c) if isinstance(c, str) else c)


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")


def canonical_guid(c: Column | str) -> Column:
    """Typed id text to a canonical GUID, or null when it is not one.

    Surrounding white space is removed and case ignored; braces, missing
    hyphens and anything else make the text invalid.
    """
    text = F.lower(strip_ws(F.col(c) if isinstance(c, str) else c))
    # the length rules out a line end behind the id
    return F.when(text.rlike(GUID_PATTERN) & (F.length(text) == 36), text)


def name_based_guid(*parts: Column) -> Column:
    """A GUID derived from the given values (MD5, hyphenated 8-4-4-4-12).

    Deterministic, so a retried task or rerun batch gives the same ids.
    """
    digest = F.md5(F.concat_ws(":", F.lit("orderlake"), *[p.cast("string") for p in parts]))
    return F.regexp_replace(digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def random_guid() -> Column:
    """A new random lower-case GUID per row (changes when the plan reruns)."""
    return F.lower(F.expr("uuid()"))
