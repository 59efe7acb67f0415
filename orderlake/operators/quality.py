"""Post-load integrity checks over the flat export and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.ids import id_key
from orderlake.operators.joins import bounded_broadcast, catalog_by_key
from orderlake.operators.nesting import distinct_lines, distinct_products
from orderlake.schema import FLAT_LINE_COLUMNS


def dedupe_order_lines(lines: DataFrame) -> DataFrame:
    """Drop rows repeated by a double load: rows equal in all six columns
    (null equal to null) collapse to one; all other rows are kept."""
    return lines.select(*FLAT_LINE_COLUMNS).dropDuplicates()


def validate_lines(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines pointing to a missing order or a missing product.

    One row per problem (``unknown_order``, ``unknown_product``), so a line
    failing both gives two rows; a null ``product_id`` is never reported.
    Clean data gives no rows.

    The distinct order keys of the lines (partially aggregated, so a hot
    order collapses map-side) are anti-joined with the header keys to find
    the unknown orders; that set, like the catalog, is broadcast after a
    size check, so the distinct lines are checked where they are and are
    never shuffled by order key.
    """
    distinct = distinct_lines(lines)
    header_keys = headers.select(id_key("id").alias("_ok")).distinct()
    unknown_orders = bounded_broadcast(
        distinct.select("_ok").distinct().join(header_keys, "_ok", "left_anti").withColumn("_unknown_order", F.lit(True))
    )
    catalog = catalog_by_key(products).select("_pk", F.lit(True).alias("_known_product"))
    checked = distinct.join(unknown_orders, "_ok", "left").join(
        catalog, id_key("product_id") == F.col("_pk"), "left"
    )
    reasons = F.filter(
        F.array(
            F.when(F.col("_unknown_order").isNotNull(), F.lit("unknown_order")),
            F.when(F.col("product_id").isNotNull() & F.col("_known_product").isNull(), F.lit("unknown_product")),
        ),
        lambda r: r.isNotNull(),
    )
    return checked.select("order_id", "line_no", "id", "product_id", F.explode(reasons).alias("reason"))


def orders_without_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Header orders that no line points to (order id compared ignoring case)."""
    line_keys = lines.select(id_key("order_id").alias("_ok")).distinct()
    return headers.join(line_keys, id_key(headers["id"]) == F.col("_ok"), "left_anti").select(
        "id", "total_price", "order_date", "status"
    )


def check_counts(
    stored_orders: DataFrame,
    invalid_lines: DataFrame,
    expected_orders: int,
    expected_invalid_lines: int,
) -> DataFrame:
    """Two rows comparing actual counts with what the caller expects."""
    spark = stored_orders.sparkSession
    actual = stored_orders.select(F.lit("orders").alias("check_name"), F.lit(1).alias("_one")).unionByName(
        invalid_lines.select(F.lit("invalid_lines").alias("check_name"), F.lit(1).alias("_one"))
    )
    expected = spark.createDataFrame(
        [("orders", int(expected_orders)), ("invalid_lines", int(expected_invalid_lines))],
        "check_name string, expected bigint",
    )
    counts = actual.groupBy("check_name").agg(F.count("_one").alias("actual"))
    return (
        expected.join(counts, "check_name", "left")
        .select(
            "check_name",
            F.coalesce(F.col("actual"), F.lit(0)).cast("bigint").alias("actual"),
            "expected",
        )
        .withColumn("ok", F.col("actual") == F.col("expected"))
        .select("check_name", "actual", "expected", "ok")
    )


def product_conflicts(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose embedded copies disagree in name or price.

    One row per product id with more than one distinct (name, price):
    variants, the distinct names and prices (ascending), and the catalog's
    name and price for that id (null when not in the catalog).
    """
    copies = distinct_products(orders)
    conflicted = (
        copies.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_set("name")).alias("names"),
            F.array_sort(F.collect_set("price")).alias("prices"),
        )
        .where(F.col("variants") > 1)
    )
    catalog = products.select(F.col("id").alias("_cid"), F.col("name").alias("catalog_name"), F.col("price").alias("catalog_price"))
    return conflicted.join(catalog, F.col("id") == F.col("_cid"), "left").select(
        "id", "variants", "names", "prices", "catalog_name", "catalog_price"
    )
