"""Submitted order JSON to typed orders: parse, reject, default, dedupe.

The order service binds each request body to an order: names match in any
case, unknown keys are ignored, quoted numbers are accepted, and anything
that cannot bind fails that one request. Here the same rules run over a
whole table of bodies at once with built-in JSON/variant expressions; a bad
row becomes a reject with a reason and never fails the job.

Reject reasons, first applying wins:
``malformed_json`` (not exactly one JSON object), ``bad_value`` (a value
that cannot bind, or two keys equal ignoring case), ``missing_lines``
(``orderProducts`` absent or null), ``null_line`` (a null line) and
``duplicate_id`` (decided against the store by :func:`resolve_duplicates`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import json_values as jv
from orderlake.functions.ids import ZERO_GUID, id_key, name_based_guid
from orderlake.functions.money import lines_total
from orderlake.operators.joins import bounded_broadcast
from orderlake.schema import LINE_MONEY, ORDER_COLUMNS, ORDER_MONEY


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def dedupe_requests(raw: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id.

    Redelivered copies of a request are equal in every column, so exact
    row distinctness is the same as one row per ``key``; it plans as a hash
    aggregation with map-side combining (a per-key ``first`` would need a
    sort-based one).
    """
    return raw.distinct()


def _lower_keys(m: Column) -> Column:
    """The object map with lower-case keys; null when two keys collide."""
    return F.when(~_flag(jv.has_case_collision(m)), F.transform_keys(m, lambda k, _v: F.lower(k)))


def _stage_lines(items: Column) -> Column:
    """Submitted lines (variants) to typed lines, in a few flat passes.

    Each pass only reads fields of the previous pass's structs, so no JSON
    value is decoded twice.
    """
    raw = F.transform(
        items,
        lambda e: F.struct(jv.is_json_null(e).alias("n"), jv.object_map(e).alias("om")),
    )
    keyed = F.transform(
        raw,
        lambda x: F.struct(
            x["n"].alias("n"),
            (~x["n"] & (x["om"].isNull() | _flag(jv.has_case_collision(x["om"])))).alias("bad"),
            _lower_keys(x["om"]).alias("lm"),
        ),
    )
    fields = F.transform(
        keyed,
        lambda x: F.struct(
            x["n"].alias("n"),
            x["bad"].alias("bad"),
            F.try_element_at(x["lm"], F.lit("id")).alias("vid"),
            F.try_element_at(x["lm"], F.lit("price")).alias("vprice"),
            F.try_element_at(x["lm"], F.lit("quantity")).alias("vqty"),
            F.try_element_at(x["lm"], F.lit("product")).alias("vprod"),
        ),
    )

    def typed(x):
        lid, lid_bad = jv.read_guid(x["vid"])
        price, price_bad = jv.read_money(x["vprice"], "decimal(18,2)")
        qty, qty_bad = jv.read_int(x["vqty"])
        prod_null = jv.is_json_null(x["vprod"])
        pm = jv.object_map(x["vprod"])
        return F.struct(
            x["n"].alias("n"),
            (x["bad"] | _flag(lid_bad) | _flag(price_bad) | _flag(qty_bad)).alias("bad"),
            F.coalesce(lid, F.lit(ZERO_GUID)).alias("id"),
            F.coalesce(price, F.lit(0).cast(LINE_MONEY)).alias("price"),
            F.coalesce(qty, F.lit(0)).alias("quantity"),
            prod_null.alias("pn"),
            (~prod_null & (pm.isNull() | _flag(jv.has_case_collision(pm)))).alias("pbad"),
            _lower_keys(pm).alias("pm"),
        )

    typed_lines = F.transform(fields, typed)

    def with_product(x):
        pid, pid_bad = jv.read_guid(F.try_element_at(x["pm"], F.lit("id")))
        name, name_bad = jv.read_text(F.try_element_at(x["pm"], F.lit("name")))
        price, price_bad = jv.read_money(F.try_element_at(x["pm"], F.lit("price")), "decimal(18,2)")
        product = F.when(
            ~x["pn"],
            F.struct(
                F.coalesce(pid, F.lit(ZERO_GUID)).alias("id"),
                name.alias("name"),
                F.coalesce(price, F.lit(0).cast(LINE_MONEY)).alias("price"),
            ),
        )
        bad = x["bad"] | (~x["pn"] & (x["pbad"] | _flag(pid_bad) | _flag(name_bad) | _flag(price_bad)))
        line = F.when(
            ~x["n"],
            F.struct(x["id"].alias("id"), x["price"].alias("price"), x["quantity"].alias("quantity"), product.alias("product")),
        )
        return F.struct(line.alias("line"), x["n"].alias("is_null"), (~x["n"] & bad).alias("bad"))

    return F.transform(typed_lines, with_product)


_TOP_KEYS = {
    "id": "id",
    "customername": "customer_name",
    "customeraddress": "customer_address",
    "customerphonenumber": "customer_phone_number",
    "orderproducts": "order_products",
    "totalprice": "total_price",
    "orderdate": "order_date",
    "status": "status",
}
_PRESENCE = (("id", "has_id"), ("totalprice", "has_total"), ("orderdate", "has_date"), ("status", "has_status"))


def _keep(x: Column, names: list[str]) -> list[Column]:
    return [x[n].alias(n) for n in names]


def _parse_stages(keep: list[str], body_col: str):
    """The parse as a chain of struct-to-struct steps.

    The steps run as higher-order-function lambdas over a one-element array,
    so Spark evaluates them without generating code for them: the parse is
    a large expression, and compiling it for every query that uses it costs
    far more than evaluating it.
    """

    def shape(x):
        wrapped = F.concat(F.lit("["), x[body_col], F.lit(",0]"))
        items = F.try_variant_get(F.try_parse_json(wrapped), "$", "array<variant>")
        return F.struct(*_keep(x, keep), items.alias("_items"), wrapped.alias("_wrapped"))

    def top(x):
        items = x["_items"]
        sentinel_ok = (
            (F.size(items) == 2)
            & (F.schema_of_variant(F.get(items, 1)) == "BIGINT")
            & (F.try_variant_get(F.get(items, 1), "$", "int") == 0)
        )
        texts = F.when(items.isNull(), F.from_json(x["_wrapped"], "array<string>"))
        repeated_keys = (
            (F.size(texts) == 2) & (F.get(texts, 1) == "0") & F.startswith(F.ltrim(F.get(texts, 0)), F.lit("{"))
        )
        return F.struct(
            *_keep(x, keep),
            F.when(_flag(sentinel_ok), jv.object_map(F.get(items, 0))).alias("_top"),
            _flag(repeated_keys).alias("_repeated"),
        )

    def keys(x):
        return F.struct(
            *_keep(x, keep),
            (x["_top"].isNull() & ~x["_repeated"]).alias("_malformed"),
            (x["_repeated"] | _flag(jv.has_case_collision(x["_top"]))).alias("_bad0"),
            _lower_keys(x["_top"]).alias("_m"),
        )

    def fields(x):
        m = x["_m"]
        return F.struct(
            *_keep(x, keep + ["_malformed", "_bad0"]),
            *[F.try_element_at(m, F.lit(k)).alias(f"_v_{v}") for k, v in _TOP_KEYS.items()],
            *[_flag(F.map_contains_key(m, F.lit(k))).alias(f) for k, f in _PRESENCE],
        )

    def typed(x):
        oid, oid_bad = jv.read_guid(x["_v_id"])
        name, name_bad = jv.read_text(x["_v_customer_name"])
        address, address_bad = jv.read_text(x["_v_customer_address"])
        phone, phone_bad = jv.read_text(x["_v_customer_phone_number"])
        total, total_bad = jv.read_money(x["_v_total_price"], "decimal(28,2)")
        date, date_bad = jv.read_datetime(x["_v_order_date"])
        status, status_bad = jv.read_text(x["_v_status"])
        lines_v = x["_v_order_products"]
        lines_absent = jv.is_json_null(lines_v)
        line_items = F.try_variant_get(lines_v, "$", "array<variant>")
        bad = (
            x["_bad0"]
            | _flag(oid_bad)
            | _flag(name_bad)
            | _flag(address_bad)
            | _flag(phone_bad)
            | _flag(total_bad)
            | _flag(date_bad)
            | _flag(status_bad)
            | (~lines_absent & line_items.isNull())
        )
        return F.struct(
            *_keep(x, keep + ["_malformed"]),
            oid.alias("id"),
            name.alias("customer_name"),
            address.alias("customer_address"),
            phone.alias("customer_phone_number"),
            line_items.alias("_line_items"),
            total.alias("total_price"),
            date.alias("order_date"),
            status.alias("status"),
            *_keep(x, [f for _, f in _PRESENCE]),
            lines_absent.alias("_lines_absent"),
            bad.alias("_bad1"),
        )

    return [shape, top, keys, fields, typed]


# Parsed columns before and after the line list, in output order.
_BEFORE_LINES = ["id", "customer_name", "customer_address", "customer_phone_number"]
_AFTER_LINES = ["total_price", "order_date", "status", "has_id", "has_total", "has_date", "has_status"]


def classify_requests(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse every body and give it a reject reason (null when usable).

    Keeps the request's own columns and adds the typed order columns, the
    ``has_*`` presence flags and ``reject_reason`` (never ``duplicate_id``;
    see :func:`resolve_duplicates`). The parse is staged so each JSON value
    is decoded once, and evaluated inside lambdas (see :func:`_parse_stages`).
    """
    keep = [c for c in requests.columns if c not in ORDER_COLUMNS]
    # Only the body travels through the lambdas; the request's other columns
    # are projected beside the generator.
    chain = F.array(F.struct(F.col(body_col).alias(body_col)))
    for stage in _parse_stages([], body_col):
        chain = F.transform(chain, stage)

    def lines_once(x):
        return F.struct(
            *_keep(x, _BEFORE_LINES + ["_malformed", "_bad1", "_lines_absent"]),
            _stage_lines(x["_line_items"]).alias("_lines"),
            *_keep(x, _AFTER_LINES),
        )

    def reasons(x):
        reason = (
            F.when(x["_malformed"], F.lit("malformed_json"))
            .when(x["_bad1"] | _flag(F.exists(x["_lines"], lambda l: l["bad"])), F.lit("bad_value"))
            .when(x["_lines_absent"], F.lit("missing_lines"))
            .when(_flag(F.exists(x["_lines"], lambda l: l["is_null"])), F.lit("null_line"))
        )
        return F.struct(
            *_keep(x, _BEFORE_LINES),
            F.when(~x["_lines_absent"], F.transform(x["_lines"], lambda l: l["line"])).alias("order_products"),
            *_keep(x, _AFTER_LINES),
            reason.alias("reject_reason"),
        )

    chain = F.transform(F.transform(chain, lines_once), reasons)
    return requests.select(*keep, F.inline(chain))


def parse_orders(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Typed orders of the bodies that bind (no malformed JSON, no bad value).

    Values are as supplied, with no defaults; ``has_*`` tell which optional
    keys were present. Orders without a line list or with a null line are
    kept here; :func:`split_rejects` sets them aside.
    """
    classified = classify_requests(requests, body_col)
    return classified.where(
        F.col("reject_reason").isNull() | F.col("reject_reason").isin("missing_lines", "null_line")
    ).drop("reject_reason")


def split_rejects(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, rejected rows) of a classified table."""
    ok = F.col("reject_reason").isNull()
    return classified.where(ok), classified.where(~ok)


def run_time() -> _dt.datetime:
    """The current UTC wall-clock time, fixed once per call."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def apply_defaults(
    orders: DataFrame,
    id_expr: Column | None = None,
    now: _dt.datetime | None = None,
) -> DataFrame:
    """Fill what an order gets at creation unless the sender supplied it.

    * ``id``: ``id_expr`` (default: a GUID derived from ``request_id``, so a
      rerun gives the same ids; pass ``random_guid()`` for random ones);
    * ``total_price``: the sum of line prices, quantity ignored, 0.00 for no lines;
    * ``order_date``: ``now``, one value for the whole call;
    * ``status``: ``Pending``; an explicit null stays null.
    """
    if id_expr is None:
        id_expr = name_based_guid(F.lit("order-request"), F.col("request_id"))
    now = now or run_time()
    return orders.withColumns(
        {
            "id": F.when(F.col("has_id"), F.col("id")).otherwise(id_expr),
            "total_price": F.when(F.col("has_total"), F.col("total_price"))
            .otherwise(lines_total("order_products"))
            .cast(ORDER_MONEY),
            "order_date": F.when(F.col("has_date"), F.col("order_date")).otherwise(
                # as text: a Python time would be read in the host's zone
                F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
            ),
            "status": F.when(F.col("has_status"), F.col("status")).otherwise(F.lit("Pending")),
        }
    )


def resolve_duplicates(
    classified: DataFrame,
    stored_ids: DataFrame,
    time_col: str = "received_at",
    key_col: str = "request_id",
    broadcast_rows: int | None = None,
) -> DataFrame:
    """Mark ``duplicate_id`` on usable rows whose supplied id is taken.

    An id is taken when the store already holds it (ignoring case) or an
    earlier usable request carries it (earliest ``time_col``, then smallest
    ``key_col``, wins). The store's ids are first cut down to the ids the
    requests carry (a semi join against the candidate ids, broadcast after a
    size check), so the whole store is scanned but never shuffled. One
    aggregation over candidate and matching stored ids -- partial before
    the shuffle, so a hot id never sits whole in one task -- is then joined
    back on the id.
    """
    usable = F.col("reject_reason").isNull() & F.col("id").isNotNull()
    cands = classified.where(usable).select(
        id_key("id").alias("_k"),
        F.lit(False).alias("_stored"),
        F.struct(F.col(time_col).alias("t"), F.col(key_col).alias("k")).alias("_first"),
    )
    cand_keys = cands.select("_k").distinct()
    cand_keys = bounded_broadcast(cand_keys, broadcast_rows) if broadcast_rows else cand_keys
    stored = (
        stored_ids.select(id_key("id").alias("_k"))
        .join(cand_keys, "_k", "left_semi")
        .select("_k", F.lit(True).alias("_stored"), F.lit(None).cast(cands.schema["_first"].dataType).alias("_first"))
    )
    owners = (
        cands.unionByName(stored)
        .groupBy("_k")
        .agg(F.max("_stored").alias("_in_store"), F.min("_first").alias("_first"))
        .where(F.col("_first").isNotNull())
    )
    duplicate = F.col("_in_store") | (F.col("_first.k") != F.col(key_col))
    checked = (
        classified.where(usable)
        .join(owners, id_key("id") == F.col("_k"), "left")
        .withColumn("reject_reason", F.when(_flag(duplicate), F.lit("duplicate_id")))
        .drop("_k", "_in_store", "_first")
    )
    # rows without an id to check stay out of the join: they would all meet in one task
    return checked.unionByName(classified.where(~usable))


def duplicate_order_ids(
    parsed: DataFrame,
    stored: DataFrame,
    time_col: str = "received_at",
    broadcast_rows: int | None = None,
) -> DataFrame:
    """Ids submitted by two or more requests, or submitted and already stored.

    ``parsed`` holds one row per request with its supplied ``id`` (null when
    none). Result: id (lower case), request_count, first_request_id (earliest
    received, then smallest request id) and in_store. With
    ``broadcast_rows``, the supplied ids are broadcast (after a size check)
    to cut the store's ids down where they are scanned.
    """
    reqs = parsed.where(F.col("id").isNotNull()).select(
        id_key("id").alias("id"),
        F.lit(False).alias("_stored"),
        F.col("request_id"),
        F.struct(F.col(time_col).alias("t"), F.col("request_id").alias("k")).alias("_first"),
    )
    store_ids = stored.select(id_key("id").alias("id"))
    if broadcast_rows:
        store_ids = store_ids.join(bounded_broadcast(reqs.select("id").distinct(), broadcast_rows), "id", "left_semi")
    store_ids = store_ids.select(
        "id",
        F.lit(True).alias("_stored"),
        F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast(reqs.schema["_first"].dataType).alias("_first"),
    )
    return (
        reqs.unionByName(store_ids)
        .groupBy("id")
        .agg(
            F.count("request_id").alias("request_count"),
            F.min("_first").getField("k").alias("first_request_id"),
            F.max("_stored").alias("in_store"),
        )
        .where((F.col("request_count") >= 2) | ((F.col("request_count") >= 1) & F.col("in_store")))
    )
