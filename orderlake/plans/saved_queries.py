"""Saved queries: named SQL over the order tables with named parameters.

The order service runs named stored procedures with an optional bag of
input-only parameters. Here a saved query is SQL text with ``:name``
markers, run by ``spark.sql`` over the tables passed in (referenced as
``{table}``), so Catalyst plans it like any other query.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

ORDER_SELECT = (
    "id, customer_name, customer_address, customer_phone_number, "
    "order_products, total_price, order_date, status"
)

# Saved query name -> SQL text; tables in braces, parameters as :name.
SAVED_QUERIES = {
    "get_orders": f"SELECT {ORDER_SELECT} FROM {{stored_orders}}",
    "get_order_by_id": (
        f"SELECT {ORDER_SELECT} FROM {{stored_orders}} "
        "WHERE lower(id) = lower(trim(:order_id))"
    ),
    "get_orders_by_status": (
        f"SELECT {ORDER_SELECT} FROM {{stored_orders}} "
        "WHERE lower(trim(status)) = lower(trim(:status))"
    ),
    "get_order_lines": (
        "SELECT o.id AS order_id, CAST(p.pos AS INT) AS line_no, p.line.id AS id, p.line.price AS price, "
        "p.line.quantity AS quantity, p.line.product.id AS product_id "
        "FROM {stored_orders} o LATERAL VIEW posexplode(o.order_products) p AS pos, line "
        "WHERE lower(o.id) = lower(trim(:order_id))"
    ),
    "validate_order_products": (
        "WITH l AS (SELECT DISTINCT order_id, line_no, id, price, quantity, product_id FROM {order_lines}) "
        "SELECT order_id, line_no, id, product_id, 'unknown_order' AS reason FROM l "
        "WHERE NOT EXISTS (SELECT 1 FROM {order_headers} h WHERE lower(h.id) = lower(l.order_id)) "
        "UNION ALL "
        "SELECT order_id, line_no, id, product_id, 'unknown_product' AS reason FROM l "
        "WHERE product_id IS NOT NULL "
        "AND NOT EXISTS (SELECT 1 FROM {menu_products} p WHERE lower(p.id) = lower(l.product_id))"
    ),
    "revenue_by_day": (
        "SELECT CAST(order_date AS DATE) AS order_day, count(*) AS orders, "
        "CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue FROM {stored_orders} "
        "WHERE (:from_day IS NULL OR CAST(order_date AS DATE) >= CAST(:from_day AS DATE)) "
        "GROUP BY CAST(order_date AS DATE)"
    ),
}

_MARKER = re.compile(r"(?<![:\w]):([A-Za-z_]\w*)")
_TABLE = re.compile(r"\{(\w+)\}")


def query_parameters(name: str) -> list[str]:
    """The parameter names a saved query uses."""
    return sorted(set(_MARKER.findall(SAVED_QUERIES[name])))


def query_tables(name: str) -> list[str]:
    """The table names a saved query reads."""
    return sorted(set(_TABLE.findall(SAVED_QUERIES[name])))


def run_query(
    spark: SparkSession,
    name: str,
    tables: dict[str, DataFrame],
    params: dict | None = None,
) -> DataFrame:
    """Run saved query ``name`` over ``tables`` with named ``params``.

    Parameters are input-only values bound by Spark (never spliced into the
    text). A parameter the query uses but the caller omits is bound to null,
    as a missing optional procedure argument; unknown names raise.
    """
    if name not in SAVED_QUERIES:
        raise KeyError(f"unknown saved query: {name}")
    params = dict(params or {})
    used = query_parameters(name)
    unknown = set(params) - set(used)
    if unknown:
        raise ValueError(f"saved query {name} takes no parameters named {sorted(unknown)}")
    missing_tables = set(query_tables(name)) - set(tables)
    if missing_tables:
        raise ValueError(f"saved query {name} needs tables {sorted(missing_tables)}")
    args = {p: params.get(p) for p in used}
    views = {t: tables[t] for t in query_tables(name)}
    return spark.sql(SAVED_QUERIES[name], args=args or None, **views)
