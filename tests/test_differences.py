"""Differences between two stores are found exactly, whatever the number of parts."""

import pytest
from pyspark.sql import functions as F

from orderlake.operators.differences import compare_stores
from orderlake.schema import ORDER_COLUMNS
from orderlake.sources import read_table


@pytest.mark.parametrize("parts", [1, 4_096])
def test_planted_changes_are_found(spark, data_dir, parts):
    old = read_table(spark, f"{data_dir}/sf0.001", "stored_orders")
    ids = [r["id"] for r in old.where(F.size("order_products") > 1).orderBy("id").limit(5).collect()]
    new = old.where(F.col("id") != ids[0]).withColumns(
        {
            "id": F.when(F.col("id") == ids[1], F.upper("id")).otherwise(F.col("id")),
            "order_date": F.when(F.col("id") == ids[2], F.expr("order_date + interval 1 microsecond")).otherwise(F.col("order_date")),
            "order_products": F.when(F.col("id") == ids[3], F.slice("order_products", 2, 99)).otherwise(F.col("order_products")),
            "status": F.when(F.col("id").isin(ids[3:]), "  ").otherwise(F.col("status")),
            "batch_id": F.lit("other"),
        }
    )
    old = old.withColumn("status", F.when(F.col("id").isin(ids[3:]), None).otherwise(F.col("status")))
    expected = {
        ids[0]: ("removed", None),
        ids[1]: ("removed", None),
        ids[1].upper(): ("added", None),
        ids[2]: ("changed", ["order_date"]),
        ids[3]: ("changed", ["order_products", "status"]),
        ids[4]: ("changed", ["status"]),
    }
    found = {r["id"]: (r["change"], r["changed_columns"]) for r in compare_stores(old, new, parts).collect()}
    assert found == expected
    swapped = {r["id"]: r["change"] for r in compare_stores(new, old, parts).collect()}
    other = {"added": "removed", "removed": "added"}
    assert swapped == {i: other.get(change, change) for i, (change, _) in expected.items()}


def test_equal_stores_give_no_rows(spark, data_dir):
    stored = read_table(spark, f"{data_dir}/odd", "stored_orders")
    assert compare_stores(stored, stored.repartition(3)).count() == 0
    assert compare_stores(stored.limit(0), stored.limit(0)).count() == 0
    assert {r["change"] for r in compare_stores(stored.limit(0), stored.select("batch_id", *ORDER_COLUMNS)).collect()} == {"added"}
