"""Lenient typed reads of submitted JSON values held as variants.

Submitted order JSON is matched the way the order service binds request
bodies: key names in any case, unknown keys ignored, numbers possibly quoted.
Each reader returns ``(value, bad)``: ``value`` is null when the key is
absent (SQL null variant), and ``bad`` is true when the value is present but
cannot bind -- JSON null where a value type is required, a wrong type, a
fraction where an integer is required, or a price finer than cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.ids import GUID_ANY_CASE_PATTERN

_INTEGRAL = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_NUMBER_TEXT = r"^\s*-?\d+(\.\d+)?([eE][+-]?\d+)?\s*$"
_INTEGER_TEXT = r"^\s*-?\d+\s*$"
# A plain number with a digit other than 0 behind its second decimal.
_FINER_THAN_CENTS = r"^[^eE]*\.\d{2}\d*[1-9]\d*\s*$"
# A full local date-time, and its UTC offset if it has one (Z, +hh, +hhmm or +hh:mm).
_DATE_TIME = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(Z|z|[+-]\d{2}(?::?\d{2})?)?\z"


def object_map(v: Column) -> Column:
    """A JSON object variant as ``map<string,variant>``; null otherwise."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def has_case_collision(m: Column) -> Column:
    """True when two keys of the map are equal ignoring case."""
    return F.size(m) != F.size(F.array_distinct(F.transform(F.map_keys(m), F.lower)))


def field(m: Column, name: str) -> Column:
    """The value of key ``name`` (given in lower case), matched in any case."""
    return F.get(F.map_values(F.map_filter(m, lambda k, _v: F.lower(k) == F.lit(name))), 0)


def is_json_null(v: Column) -> Column:
    """Absent (SQL null) or explicit JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def read_guid(v: Column) -> tuple[Column, Column]:
    text = F.try_variant_get(v, "$", "string")
    # the length also rules out a line end behind the id
    ok = (_kind(v) == "STRING") & text.rlike(GUID_ANY_CASE_PATTERN) & (F.length(text) == 36)
    return F.when(ok, F.lower(text)), v.isNotNull() & ~F.coalesce(ok, F.lit(False))


def read_text(v: Column) -> tuple[Column, Column]:
    kind = _kind(v)
    value = F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
    return value, v.isNotNull() & ~kind.isin("STRING", "VOID")


def read_money(v: Column, dtype: str) -> tuple[Column, Column]:
    kind = _kind(v)
    text = F.try_variant_get(v, "$", "string")
    numeric = (
        kind.startswith("DECIMAL")
        | kind.isin(*_INTEGRAL, "DOUBLE", "FLOAT")
        | ((kind == "STRING") & text.rlike(_NUMBER_TEXT))
    )
    exact = F.try_variant_get(v, "$", "decimal(38,10)")
    value = exact.try_cast(dtype)
    ok = numeric & (exact == F.round(exact, 2)) & ~text.rlike(_FINER_THAN_CENTS) & value.isNotNull()
    return F.when(ok, value), v.isNotNull() & ~F.coalesce(ok, F.lit(False))


def read_int(v: Column) -> tuple[Column, Column]:
    kind = _kind(v)
    text = F.try_variant_get(v, "$", "string")
    integral = kind.isin(*_INTEGRAL) | ((kind == "STRING") & text.rlike(_INTEGER_TEXT))
    value = F.try_variant_get(v, "$", "int")
    ok = integral & value.isNotNull()
    return F.when(ok, value), v.isNotNull() & ~F.coalesce(ok, F.lit(False))


def parse_wall_time(text: Column) -> Column:
    """ISO date-time text to UTC wall time (``timestamp_ntz``).

    Text without an offset is taken as given; text with ``Z``, ``+hh`` or
    ``+hh:mm`` is shifted to UTC. Anything but a full date-time in one of these
    forms gives null. Independent of the session time zone.
    """
    offset = F.regexp_extract(text, _DATE_TIME, 2)
    digits = F.rpad(F.regexp_replace(offset, "[^0-9]", ""), 4, "0")
    minutes = F.when(F.startswith(offset, F.lit("-")), F.lit(-1)).otherwise(F.lit(1)) * (
        F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int")
    )
    wall = F.when(text.rlike(_DATE_TIME), F.regexp_extract(text, _DATE_TIME, 1)).try_cast("timestamp_ntz")
    return wall - F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.lit(0).cast("decimal(18,6)"))


def read_datetime(v: Column) -> tuple[Column, Column]:
    kind = _kind(v)
    value = F.when(kind == "STRING", parse_wall_time(F.trim(F.try_variant_get(v, "$", "string"))))
    return value, v.isNotNull() & ~F.coalesce(value.isNotNull(), F.lit(False))
