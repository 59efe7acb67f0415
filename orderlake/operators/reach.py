"""How many different customers order, answered from small stored summaries.

A summary holds one day of one batch of orders: their number, a sketch of the
customers' phone numbers and a sketch of the order totals. Summaries can be
added up, so any period is answered without reading orders again, and a late
batch only adds its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.reports import phone_key

_CUSTOMER_BITS = 13  # a standard error of about 1.2% in the number of customers
_TOTALS_KEPT = 800  # the median's rank is off by less than 1% of the orders
_MOST_CENTS = 2**63 - 1
SUMMARY = "day date, orders long, customers binary, totals binary"


def summarise_orders(orders: DataFrame) -> DataFrame:
    """One summary per calendar day of ``order_date``.

    Totals are kept in cents; one beyond 64 bits counts as the largest that fits.
    """
    cents = F.col("total_price") * 100
    cents = F.greatest(F.least(cents, F.lit(_MOST_CENTS)), F.lit(-_MOST_CENTS)).cast("long")
    return orders.groupBy(F.to_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_agg(phone_key(F.col("customer_phone_number")), _CUSTOMER_BITS).alias("customers"),
        F.kll_sketch_agg_bigint(cents, _TOTALS_KEPT).alias("totals"),
    )


def add_batch(orders: DataFrame, folder: str, batch: str) -> None:
    """Store the summaries of a batch under its label; loading it again replaces them."""
    summarise_orders(orders).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch}")


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The summaries of all batches stored in ``folder``."""
    return spark.read.schema(SUMMARY).parquet(folder)


def _periods(summaries: DataFrame, days: int, step: int = 1) -> DataFrame:
    """Summaries of the periods that end with each day, joined from parts that end ``step`` days apart."""
    ends = F.transform(F.sequence(F.lit(0), F.lit(days - 1), F.lit(step)), lambda later: F.date_add("day", later))
    return summaries.withColumn("day", F.explode(ends)).groupBy("day").agg(
        F.sum("orders").alias("orders"),
        F.hll_union_agg("customers").alias("customers"),
        F.kll_merge_agg_bigint("totals", _TOTALS_KEPT).alias("totals"),
    )


def trailing_reach(summaries: DataFrame) -> DataFrame:
    """Per day with orders: orders, customers and the middle total of the days up to it.

    Customers are counted over 7, 28 and 91 days, orders and the median over 28.
    Longer periods are put together from whole weeks.
    """
    customers = F.hll_sketch_estimate("customers")
    median = F.kll_sketch_get_quantile_bigint("totals", F.lit(0.5).cast("double"))
    weeks = _periods(summaries, 7)
    month = _periods(weeks, 28, 7).select(
        "day",
        F.col("orders").alias("orders_28d"),
        customers.alias("customers_28d"),
        (median.cast("decimal(20,0)") / 100).cast("decimal(28,2)").alias("median_28d"),
    )
    return (
        summaries.select("day")
        .distinct()
        .join(weeks.select("day", customers.alias("customers_7d")), "day")
        .join(month, "day")
        .join(_periods(weeks, 91, 7).select("day", customers.alias("customers_91d")), "day")
        .select("day", "orders_28d", "customers_7d", "customers_28d", "customers_91d", "median_28d")
    )
