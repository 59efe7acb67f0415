"""Stored-query results that the strict reader of :mod:`documents` would fail on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import json_values as jv
from orderlake.session import setting

_DAY = r"^\d{4}-\d{2}-\d{2}\z"


def _number(read: tuple[Column, Column], v: Column) -> Column:
    """Whether a value is no such number; quoted ones are none."""
    return read[1] | (F.schema_of_variant(v) == "STRING")


def _bad_date(v: Column) -> Column:
    text = F.try_variant_get(v, "$", "string")
    short = F.regexp_replace(text, r"(\.\d{6})\d+", "$1")
    read = F.coalesce(jv.parse_wall_time(short), F.when(text.rlike(_DAY), text).try_cast("timestamp_ntz"))
    return v.isNotNull() & ~F.coalesce((F.schema_of_variant(v) == "STRING") & read.isNotNull(), F.lit(False))


def _any(*faults: Column) -> Column:
    found = F.lit(False)
    for fault in faults:
        found = found | F.coalesce(fault, F.lit(False))
    return found


def _order_faults(order: Column) -> Column:
    """``bad``, ``missing`` and ``null_line`` of one order; a null order has no fault."""
    fields = jv.object_map(order)
    get = lambda m, key: F.try_element_at(m, F.lit(key))
    lines = get(fields, "OrderProducts")

    def bad_product(v: Column) -> Column:
        m = jv.object_map(v)
        price = get(m, "Price")
        faults = _any(m.isNull(), jv.read_guid(get(m, "Id"))[1], jv.read_text(get(m, "Name"))[1], _number(jv.read_money(price, "decimal(18,2)"), price))
        return ~jv.is_json_null(v) & faults

    def bad_line(v: Column) -> Column:
        m = jv.object_map(v)
        price, quantity = get(m, "Price"), get(m, "Quantity")
        faults = _any(
            m.isNull(),
            jv.read_guid(get(m, "Id"))[1],
            _number(jv.read_money(price, "decimal(18,2)"), price),
            _number(jv.read_int(quantity), quantity),
            bad_product(get(m, "Product")),
        )
        return ~jv.is_json_null(v) & faults

    items = F.try_variant_get(lines, "$", "array<variant>")
    total = get(fields, "TotalPrice")
    bad = _any(
        fields.isNull(),
        jv.read_guid(get(fields, "Id"))[1],
        *(jv.read_text(get(fields, key))[1] for key in ("CustomerName", "CustomerAddress", "CustomerPhoneNumber", "Status")),
        _number(jv.read_money(total, "decimal(28,2)"), total),
        _bad_date(get(fields, "OrderDate")),
        ~jv.is_json_null(lines) & items.isNull(),
        F.exists(items, bad_line),
    )
    some = ~jv.is_json_null(order)
    return F.struct(
        (some & bad).alias("bad"),
        (some & jv.is_json_null(lines)).alias("missing"),
        (some & _any(F.exists(items, jv.is_json_null))).alias("null_line"),
    )


def undecodable_results(results: DataFrame, lists: tuple[str, ...], objects: tuple[str, ...]) -> DataFrame:
    """Results that cannot be read, with the first reason that applies.

    ``results`` come from :func:`documents.reassemble`. Reasons: ``incomplete``,
    ``malformed_json`` (not exactly one JSON value; whether a key may stand twice
    in an object is up to the session, see :func:`quarantine_results`),
    ``bad_value``, ``missing_lines`` and ``null_line``. Procedures in ``lists``
    must return a list of orders, those in ``objects`` one order; results of
    others are only checked for the first two reasons. An empty document is sound.
    """
    # a value followed by anything else does not leave exactly two elements
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col("document"), F.lit(",0]"))), "$", "array<variant>")
    root = F.when(F.size(pair) == 2, F.get(pair, 0))
    parsed = results.withColumn("_root", F.when(F.trim("document") != "", root))
    is_list, is_object = F.col("procedure_name").isin(*lists), F.col("procedure_name").isin(*objects)
    null_root = F.is_variant_null("_root")
    orders = F.when(is_list, F.try_variant_get("_root", "$", "array<variant>")).when(is_object, F.array("_root"))
    faults = F.when(~null_root, F.transform(orders, _order_faults))
    has = lambda name: F.exists("_faults", lambda x: x[name])
    reason = (
        F.when(~F.col("complete"), "incomplete")
        .when(F.col("document") == "", None)
        .when(F.col("_root").isNull(), "malformed_json")
        .when((is_list & ~null_root & F.col("_faults").isNull()) | has("bad"), "bad_value")
        .when(has("missing"), "missing_lines")
        .when(has("null_line"), "null_line")
    )
    checked = parsed.withColumn("_faults", faults).withColumn("reason", reason)
    return checked.where(F.col("reason").isNotNull()).select("result_id", "procedure_name", "reason", "document")


def quarantine_results(results: DataFrame, lists: tuple[str, ...], objects: tuple[str, ...], path: str) -> DataFrame:
    """Write the :func:`undecodable_results` to ``path`` and read them back.

    Of a key that stands twice in an object the last value counts, as it does
    for the service's reader.
    """
    spark = results.sparkSession
    with setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        faulty = undecodable_results(results, lists, objects)
        faulty.write.parquet(path)
    return spark.read.schema(faulty.schema).parquet(path)
