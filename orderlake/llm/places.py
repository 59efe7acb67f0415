"""Running totals in key order, over all tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.staging import stage


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that come before in ``order``.

    ``order`` should tell all rows apart. Rows are dealt out by ranges of it and
    only each range's sum is brought together, so no task sees all rows.
    """
    dealt = stage(df.repartitionByRange(*order).select(F.struct("*").alias("row"), F.spark_partition_id().alias("part")), "ranges")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("part").agg(F.sum(f"row.{value}").alias("n"))
    starts = sums.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))  # one row a task
    fields = dealt.join(F.broadcast(starts), "part").select("part", "start", "row.*")
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("start") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return fields.withColumn(name, total.cast("long")).drop("part", "start")
