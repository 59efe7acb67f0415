"""Looking orders up by id: one id, or a whole table of lookup requests."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.ids import GUID_PATTERN, canonical_guid, id_key
from orderlake.operators.joins import bounded_broadcast
from orderlake.operators.nesting import nest_orders
from orderlake.schema import ORDER_COLUMNS
from orderlake.time import utc_date


# Largest set of looked-up ids broadcast to the scans of the order tables.
WANTED_BROADCAST_ROWS = 5_000_000


def _distinct_lookups(lookups: DataFrame) -> DataFrame:
    """One row per lookup id; copies of a lookup are equal in every column,
    so plain row distinctness suffices and plans as a hash aggregation."""
    return lookups.select("lookup_id", "requested_at", "order_id").distinct()


def canonical_order_id(text: str) -> str:
    """Normalise one typed id; raise ``ValueError`` when it is not a GUID."""
    if not isinstance(text, str):
        raise ValueError(f"order id must be text, got {text!r}")
    canon = text.strip().lower()
    if not re.match(GUID_PATTERN, canon):
        raise ValueError(f"not a hyphenated GUID: {text!r}")
    return canon


def get_order_by_id(orders: DataFrame, order_id: str) -> DataFrame:
    """The order whose id equals ``order_id`` ignoring case; zero rows if none.

    Any casing of a GUID sorts between its upper- and lower-case forms, so
    that range is added as a filter Parquet can push to row-group statistics
    (files are written sorted by id); the exact case-insensitive test runs on
    the rows that survive.
    """
    canon = canonical_order_id(order_id)
    return orders.where(
        (F.col("id") >= F.lit(canon.upper())) & (F.col("id") <= F.lit(canon)) & (id_key("id") == F.lit(canon))
    ).select(*ORDER_COLUMNS)


def parse_lookup_ids(lookups: DataFrame) -> DataFrame:
    """One row per lookup: raw_text, canonical GUID (or null) and valid."""
    deduped = _distinct_lookups(lookups)
    return deduped.select(
        "lookup_id",
        F.col("order_id").alias("raw_text"),
        canonical_guid("order_id").alias("canonical"),
    ).withColumn("valid", F.col("canonical").isNotNull())


def _known_ids(stored: DataFrame, headers: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Distinct lower-case ids of both order sources with where they live.

    With ``wanted`` (column ``_k``, broadcast after a size check), each id
    column is first semi-joined with it where it is scanned, so only the
    ids being asked about are shuffled, not every stored id.
    """

    def ids(df: DataFrame, source: str) -> DataFrame:
        keyed = df.select(id_key("id").alias("_k"))
        if wanted is not None:
            keyed = keyed.join(wanted, "_k", "left_semi")
        return keyed.select("_k", F.lit(source).alias("found_in"))

    return (
        ids(stored, "stored_orders")
        .unionByName(ids(headers, "order_headers"))
        .groupBy("_k")
        .agg(F.min("found_in").alias("found_in"))
    )


def lookup_hit_rate(lookups: DataFrame, stored: DataFrame, headers: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """Per UTC day of the request: lookups, invalid, found and missed.

    Lookups are first counted per (canonical id, day): that partial
    aggregation collapses the fixed probe id and any other hot id before
    the join with the known ids, so no task receives a hot key whole. The
    order tables contribute only the ids being looked up (see
    :func:`_known_ids`).
    """
    parsed = (
        _distinct_lookups(lookups)
        .select(canonical_guid("order_id").alias("_k"), utc_date("requested_at", session_time_zone).alias("lookup_day"))
        .groupBy("lookup_day", "_k")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    wanted = bounded_broadcast(parsed.select("_k").where(F.col("_k").isNotNull()).distinct(), WANTED_BROADCAST_ROWS)
    known = _known_ids(stored, headers, wanted).select("_k", F.lit(True).alias("_found"))
    joined = parsed.join(known, "_k", "left")
    invalid = F.col("_k").isNull()
    found = ~invalid & F.coalesce(F.col("_found"), F.lit(False))
    return joined.groupBy("lookup_day").agg(
        F.sum("_n").cast("bigint").alias("lookups"),
        F.sum(F.when(invalid, F.col("_n")).otherwise(0)).cast("bigint").alias("invalid"),
        F.sum(F.when(found, F.col("_n")).otherwise(0)).cast("bigint").alias("found"),
        F.sum(F.when(~invalid & ~found, F.col("_n")).otherwise(0)).cast("bigint").alias("missed"),
    )


def get_orders_by_ids(
    lookups: DataFrame,
    stored: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Answer a table of lookups: the whole order for every lookup that hits.

    Only the requested ids are nested: the distinct canonical ids (hot ids
    collapse map-side) first semi-join the stored orders and the flat tables,
    so nesting works on the looked-up orders alone. When the id set passes
    a size check it is broadcast, and the big tables are filtered where they
    are scanned instead of being shuffled.
    """
    requests = (
        _distinct_lookups(lookups)
        .select("lookup_id", canonical_guid("order_id").alias("_k"))
        .where(F.col("_k").isNotNull())
    )
    wanted = bounded_broadcast(requests.select("_k").distinct(), WANTED_BROADCAST_ROWS)
    from_store = stored.join(wanted, id_key("id") == F.col("_k"), "left_semi").select(
        id_key("id").alias("_k"), F.lit("stored_orders").alias("found_in"), *[c for c in ORDER_COLUMNS if c != "id"]
    )
    flat_headers = headers.join(wanted, id_key("id") == F.col("_k"), "left_semi")
    flat_lines = lines.join(wanted, id_key("order_id") == F.col("_k"), "left_semi")
    from_flat = nest_orders(flat_headers, flat_lines, products).select(
        id_key("id").alias("_k"), F.lit("order_headers").alias("found_in"), *[c for c in ORDER_COLUMNS if c != "id"]
    )
    found = from_store.unionByName(from_flat)
    return requests.join(found, "_k").select(
        "lookup_id", F.col("_k").alias("order_id"), "found_in", *[c for c in ORDER_COLUMNS if c != "id"]
    )
