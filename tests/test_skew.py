"""Results stay exact when one order and one dish dominate the lines."""

import datetime as dt
from decimal import Decimal

import pytest

from orderlake.operators.nesting import lines_by_order
from orderlake.plans.oracle import ORACLE_SQL
from orderlake.schema import FLAT_LINE, ORDER_HEADER_EXPORT, PRODUCT
from tests.compare import diff


def _guid(n: int) -> str:
    return f"{n:08x}-0000-4000-8000-{n:012x}"


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Made-up tables: order 1 holds a third of all lines, dish 1 a third of
    all lines, plus repeats, an unknown order and an upper-case id."""
    base = str(tmp_path_factory.mktemp("skewed"))
    products = [(_guid(p), f"Dish {p}", Decimal(p) + Decimal("0.50")) for p in range(1, 6)]
    headers = [
        (_guid(o).upper() if o == 7 else _guid(o), f"Guest {o}", None, None, Decimal("10.00"),
         dt.datetime(2026, 1, 1 + o % 28, 12), "Pending", "load-2026-01-02-12")
        for o in range(1, 40)
    ]
    lines = []
    for i in range(600):
        order = 1 if i < 200 else 2 + i % 38
        product = 1 if i % 3 == 0 else 2 + i % 4
        lines.append((_guid(order), i, _guid(10_000 + i), Decimal(i % 17) + Decimal("0.25"), i % 4, _guid(product)))
    lines += lines[:30]
    lines.append((_guid(999), 0, _guid(99_999), Decimal("1.00"), 1, _guid(77)))
    lines.append((_guid(7), 0, _guid(88_888), Decimal("2.00"), 1, None))
    spark.createDataFrame(products, PRODUCT).coalesce(1).write.parquet(f"{base}/menu_products.parquet")
    spark.createDataFrame(headers, ORDER_HEADER_EXPORT).coalesce(1).write.parquet(f"{base}/order_headers.parquet")
    spark.createDataFrame(lines, FLAT_LINE).repartition(4).write.parquet(f"{base}/order_lines.parquet")
    return base


def test_lines_are_shuffled_before_products_are_added(spark, skewed):
    lines, products = (spark.read.parquet(f"{skewed}/{t}.parquet") for t in ("order_lines", "menu_products"))
    plan = lines_by_order(lines, products)._jdf.queryExecution().executedPlan().toString()  # the last step comes first
    assert plan.count("Exchange hashpartitioning(_ok") == 1
    assert plan.index("BroadcastHashJoin") < plan.index("Exchange hashpartitioning(_ok")
