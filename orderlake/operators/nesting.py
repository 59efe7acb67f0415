"""Nest flat header/line/product tables into orders, and flatten them back.

The flat tables are a database export: ``order_lines`` may hold exact
repeated rows (a double load), ids may differ in case, and lines may point to
unknown orders or products. Nesting keeps orders without lines (empty list)
and lines without a known product (null product).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderlake.functions.ids import id_key
from orderlake.operators.joins import catalog_by_key
from orderlake.schema import FLAT_LINE_COLUMNS, HEADER_COLUMNS, LINE, LINES, ORDER_COLUMNS

# Sort order of lines within an order; a null product id sorts after others.
_LINE_FIELDS = ["line_no", "id", "price", "quantity", "_no_product", "product_id", "order_id"]


def with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Flat lines plus ``_product``: the catalog row whose id equals
    ``product_id`` ignoring case, or null. The catalog is small and does not
    grow with orders, so it is broadcast (after a size check) and the very
    popular dish causes no skew."""
    catalog = catalog_by_key(products)
    return lines.join(catalog, id_key("product_id") == F.col("_pk"), "left").drop("_pk")


def line_struct(row: Column) -> Column:
    """Shape a flat line (with ``_product``) as the nested line type."""
    return F.struct(
        row.getField("id").alias("id"),
        row.getField("price").alias("price"),
        row.getField("quantity").alias("quantity"),
        row.getField("_product").alias("product"),
    ).cast(LINE)


def build_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct flat line: ``order_id``, ``line_no`` and the
    nested ``line`` (id, price, quantity, optional product). The line price is
    kept as given, never replaced by the product price."""
    distinct = lines.select(*FLAT_LINE_COLUMNS).dropDuplicates()
    joined = with_products(distinct, products)
    return joined.select(
        "order_id",
        "line_no",
        line_struct(F.struct(*[F.col(c) for c in ["id", "price", "quantity", "_product"]])).alias("line"),
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """The flat lines with exact repeats once, plus ``_ok``, the lower-case
    order key. Distinctness shuffles on all six columns, so even an order
    holding a large share of the lines is spread over many tasks."""
    return lines.select(*FLAT_LINE_COLUMNS).distinct().withColumn("_ok", id_key("order_id"))


def lines_by_order(lines: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Distinct lines grouped by lower-case order id, in line order.

    One shuffle, of the flat lines: products are added after it, and the
    result comes out hash-partitioned by ``_ok`` so a following join on that
    key shuffles only the other side. Elements are sorted by line_no, then
    line id, price, quantity, product_id.
    Returns ``_ok`` and ``_lines`` (array of the flat fields, plus
    ``_product`` when ``products`` is given).
    """
    flat = lines.select(*FLAT_LINE_COLUMNS, F.col("product_id").isNull().alias("_no_product"))
    src = flat.withColumn("_ok", id_key("order_id")).repartition("_ok")
    fields = list(_LINE_FIELDS)
    if products is not None:
        src = with_products(src, products)
        fields.append("_product")
    return src.groupBy("_ok").agg(F.array_sort(F.collect_set(F.struct(*fields))).alias("_lines"))


def nest_orders(
    headers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    orphans: Observation | None = None,
) -> DataFrame:
    """Nested orders from flat tables, one per header row.

    ``order_products`` holds the header's distinct lines (order id matched
    ignoring case) in line order, each with its catalog product or null;
    orders without lines get an empty list. Lines of unknown orders drop out;
    pass an ``Observation`` as ``orphans`` to count them (metric
    ``orphan_lines``) in the same pass.
    """
    grouped = lines_by_order(lines, products)
    nested = grouped.select("_ok", F.transform("_lines", line_struct).alias("_order_products"))
    if orphans is None:
        joined = headers.join(nested, id_key(headers["id"]) == F.col("_ok"), "left")
    else:
        keyed = headers.withColumn("_hk", id_key(headers["id"]))
        joined = (
            keyed.join(nested, F.col("_hk") == F.col("_ok"), "full_outer")
            .observe(
                orphans,
                F.coalesce(F.sum(F.when(F.col("_hk").isNull(), F.size("_order_products"))), F.lit(0)).alias(
                    "orphan_lines"
                ),
            )
            .where(F.col("_hk").isNotNull())
        )
    empty = F.array().cast(LINES)
    extra = [c for c in headers.columns if c not in ORDER_COLUMNS]
    return joined.select(
        *[
            F.coalesce(F.col("_order_products"), empty).alias(c) if c == "order_products" else F.col(c)
            for c in ORDER_COLUMNS
        ],
        *[F.col(c) for c in extra],
    )


def flatten_headers(orders: DataFrame) -> DataFrame:
    """The header table: every order column except the lines."""
    return orders.select(*HEADER_COLUMNS)


def flatten_lines(orders: DataFrame) -> DataFrame:
    """One row per line: order id, 0-based position, line fields, product id."""
    exploded = orders.select(F.col("id").alias("order_id"), F.posexplode("order_products").alias("line_no", "l"))
    return exploded.select(
        "order_id",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("l.id").alias("id"),
        F.col("l.price").alias("price"),
        F.col("l.quantity").alias("quantity"),
        F.col("l.product.id").alias("product_id"),
    )


def distinct_products(orders: DataFrame) -> DataFrame:
    """Distinct (id, name, price) of the non-null products embedded in lines.

    Text compares exactly, so older or re-cased copies of a product give
    separate rows. Partial aggregation collapses the popular dish map-side.
    """
    products = orders.select(F.explode("order_products.product").alias("p")).where(F.col("p").isNotNull())
    return products.select("p.id", "p.name", "p.price").dropDuplicates()
