"""Exact decimal money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schema import ORDER_MONEY


def zero_total() -> Column:
    return F.lit(0).cast(ORDER_MONEY)


def lines_total(lines: Column | str = "order_products") -> Column:
    """Sum of line prices of a nested line list; quantity plays no part.

    Folding over ``lines.price`` (not the whole struct) lets the scan read
    only the price leaf. An empty list gives 0.00; a null price adds nothing.
    """
    lines = F.col(lines) if isinstance(lines, str) else lines
    return F.aggregate(
        lines.getField("price"),
        zero_total(),
        lambda acc, p: (acc + F.coalesce(p, F.lit(0).cast("decimal(18,2)"))).cast(ORDER_MONEY),
    )


def to_cents(amount: Column) -> Column:
    """Money to integer cents."""
    return (amount * 100).cast("bigint")
