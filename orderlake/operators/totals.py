"""Order totals: the sum of line prices, quantity playing no part.

The order service computes an order's total once, at creation, as the plain
sum of its line prices; quantity and the product's own price are ignored.
These operators recompute that total from flat or nested lines and audit
stored totals against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.ids import id_key
from orderlake.functions.money import lines_total, to_cents, zero_total
from orderlake.operators.nesting import distinct_lines
from orderlake.schema import ORDER_MONEY


def _flat_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers (all columns) plus line_count and line_total of their
    distinct lines; 0 and 0.00 for orders without lines.

    Lines are made distinct, then counted and summed per order with partial
    aggregation, so no order's lines are ever gathered in one place.
    """
    per_order = distinct_lines(lines).groupBy("_ok").agg(
        F.count(F.lit(1)).alias("_count"),
        F.sum("price").alias("_total"),
    )
    joined = headers.join(per_order, id_key(headers["id"]) == F.col("_ok"), "left")
    return joined.select(
        *[headers[c] for c in headers.columns],
        F.coalesce(F.col("_count"), F.lit(0).cast("bigint")).alias("line_count"),
        F.coalesce(F.col("_total"), zero_total()).cast(ORDER_MONEY).alias("line_total"),
    )


def order_total_flat(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per header order: id, line_count, line_total from its flat lines."""
    return _flat_totals(headers.select("id"), lines).select("id", "line_count", "line_total")


def order_total_nested(orders: DataFrame) -> DataFrame:
    """Per stored order: id, line_count, line_total from its nested lines."""
    return orders.select(
        "id",
        F.size("order_products").alias("line_count"),
        lines_total("order_products").alias("line_total"),
    )


def order_summary(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every flat order with customer, line count, total and total in cents."""
    totals = _flat_totals(headers.select("id", "customer_name"), lines)
    return totals.select("id", "customer_name", "line_count", "line_total", to_cents(F.col("line_total")).alias("total_cents"))


def total_mismatches(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Flat orders whose stored total differs from their line sum."""
    totals = _flat_totals(headers.select("id", "total_price"), lines)
    return totals.where(F.col("total_price") != F.col("line_total")).select(
        "id",
        "total_price",
        "line_total",
        (F.col("total_price") - F.col("line_total")).cast("decimal(29,2)").alias("difference"),
    )


def stored_total_mismatches(orders: DataFrame) -> DataFrame:
    """Stored orders whose total differs from the sum of their line prices.

    A narrow projection of the store: no shuffle, and only the price leaf of
    the nested lines is read.
    """
    with_total = orders.select("id", "batch_id", "total_price", lines_total("order_products").alias("line_total"))
    return with_total.where(F.col("total_price") != F.col("line_total")).select(
        "id",
        "batch_id",
        "total_price",
        "line_total",
        (F.col("total_price") - F.col("line_total")).cast("decimal(29,2)").alias("difference"),
    )
