"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column | str, session_time_zone: str = "UTC") -> Column:
    """UTC calendar date of a ``timestamp`` (an instant).

    ``session_time_zone`` is the zone the session renders instants in
    (``spark.sql.session.timeZone``); the instant is shifted from it to UTC.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    wall = ts.cast("timestamp_ntz")
    if session_time_zone.upper() not in ("UTC", "Z", "GMT", "+00:00", "ETC/UTC"):
        wall = F.convert_timezone(F.lit(session_time_zone), F.lit("UTC"), wall)
    return F.to_date(wall)


def wall_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock ``timestamp_ntz`` (no zone shift)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a wall-clock timestamp."""
    return F.trunc(wall_date(ts), "month")
