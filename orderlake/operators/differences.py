"""What differs between two copies of an order store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import bounded_broadcast
from orderlake.schema import ORDER_COLUMNS

# Parts of the id space whose checksums are compared first, and the ids then fetched by a broadcast.
PARTS = 4_096
CHANGED_IDS = 2_000_000


def _order_hash() -> Column:
    """Hash of all order columns; as JSON, so that a null field counts as such wherever it stands."""
    exact = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.xxhash64(F.to_json(F.struct(*ORDER_COLUMNS), exact))


def compare_stores(old: DataFrame, new: DataFrame, parts: int = PARTS) -> DataFrame:
    """Orders that were ``added``, ``removed`` or ``changed`` between two stores.

    Orders match by their exact id, which no store has twice. Values compare
    exactly, null equal to null; the batch is not compared. ``changed_columns``
    names the columns that differ, in table order, null unless ``changed``.

    Checksums narrow the search in three steps: those of the parts of the id space
    are summed where the orders are read; only in parts that differ are single
    orders' checksums shuffled; and only the orders that differ are fetched whole.
    """
    part = (F.crc32(F.col("id").cast("binary")) % parts).cast("int")

    def hashed(orders: DataFrame) -> DataFrame:
        return orders.select("id", part.alias("part"), _order_hash().alias("hash"))

    def sums(orders: DataFrame, name: str) -> DataFrame:
        total = F.struct(F.count(F.lit(1)), F.sum(F.col("hash").cast("decimal(38,0)")))
        return hashed(orders).groupBy("part").agg(total.alias(name))

    both = sums(old, "old").join(sums(new, "new"), "part", "full_outer")
    differing = [r["part"] for r in both.where(~F.col("old").eqNullSafe(F.col("new"))).select("part").collect()]

    def marks(orders: DataFrame, name: str) -> DataFrame:
        return hashed(orders).where(part.isin(differing)).select("id", F.col("hash").alias(name))

    found = marks(old, "old").join(marks(new, "new"), "id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = found.select("id", change.alias("change"))
    changed = bounded_broadcast(found.where("change = 'changed'").select("id"), CHANGED_IDS)

    def whole(orders: DataFrame, name: str) -> DataFrame:
        return orders.join(changed, "id", "left_semi").select("id", F.struct(*ORDER_COLUMNS).alias(name))

    columns = F.array_compact(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in ORDER_COLUMNS]))
    details = whole(old, "a").join(whole(new, "b"), "id").select("id", columns.alias("changed_columns"))
    return found.join(details, "id", "left").select("id", "change", "changed_columns")
