"""Reference SQL (DuckDB dialect) stating what several queries return.

Each text reads the order tables as views named after the tables and lives
in a ``.sql`` file beside the operator that computes the same result. The
test suite runs both and compares them; they are not used at run time.
"""

from __future__ import annotations

from importlib import resources

# Query name -> SQL file in orderlake/operators (named for what it computes).
ORACLE_FILES = {
    "order_summary": "order_summary.sql",
    "total_mismatches": "total_mismatches.sql",
    "order_total_nested": "order_total_nested.sql",
    "stored_total_mismatches": "stored_total_mismatches.sql",
    "daily_order_summary": "daily_order_summary.sql",
    "product_daily_sales": "product_daily_sales.sql",
    "top_products": "top_products.sql",
    "late_loaded_orders": "late_loaded_orders.sql",
    "store_batches": "store_batches.sql",
    "reassemble_results": "reassemble_results.sql",
    "validate_lines": "validate_lines.sql",
    "orders_without_lines": "orders_without_lines.sql",
    "dedupe_order_lines": "dedupe_order_lines.sql",
    "parse_lookup_ids": "parse_lookup_ids.sql",
    "lookup_hit_rate": "lookup_hit_rate.sql",
    "list_orders": "list_orders.sql",
    "run_saved_query": "list_orders.sql",
    "flatten_headers": "flatten_headers.sql",
    "flatten_lines": "flatten_lines.sql",
    "distinct_products": "distinct_products.sql",
    "product_conflicts": "product_conflicts.sql",
    "nest_orders": "nest_orders.sql",
    "build_lines": "build_lines.sql",
    "check_counts": "check_counts.sql",
    "get_orders_by_ids": "orders_by_id_lookup.sql",
    "order_status_counts": "order_status_counts.sql",
    "line_price_drift": "line_price_drift.sql",
    "line_price_drift_monthly": "line_price_drift_monthly.sql",
    "customer_directory": "customer_directory.sql",
    "dishes_ordered_together": "dishes_ordered_together.sql",
    "line_menu_prices": "line_menu_prices.sql",
}


def load_sql(file_name: str) -> str:
    return resources.files("orderlake.operators").joinpath(file_name).read_text()


ORACLE_SQL = {name: load_sql(f) for name, f in ORACLE_FILES.items()}
