"""Join helpers: bounded broadcasts and case-insensitive keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.ids import id_key

# Largest catalog broadcast to every task; beyond it Spark plans a shuffle join.
CATALOG_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = CATALOG_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the side's row count.

    The count is one cheap job (Parquet answers it from footers). Above the
    bound the hint is left off and Spark plans a shuffle join, with adaptive
    execution free to re-plan from runtime sizes.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def catalog_by_key(products: DataFrame, max_rows: int = CATALOG_BROADCAST_ROWS) -> DataFrame:
    """The product catalog keyed by lower-case id, one row per key.

    Catalog ids are unique; should two differ only in case, the smallest id
    wins so a join never multiplies lines.
    """
    keyed = (
        products.select(id_key("id").alias("_pk"), F.struct("id", "name", "price").alias("_product"))
        .groupBy("_pk")
        .agg(F.min("_product").alias("_product"))
    )
    return bounded_broadcast(keyed, max_rows)
