"""Menu prices as they were at the time of an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.ids import id_key
from orderlake.time import wall_date


def line_menu_prices(orders: DataFrame, stored: DataFrame) -> DataFrame:
    """Each line of ``orders`` that has a product, beside the price the menu showed last by then.

    What the menu showed is known from the products embedded in ``stored``: an
    order shows each of its products' prices at its date. Of several prices at the
    same time the highest counts; null prices show nothing. Product ids match
    ignoring case. Before a product's first showing, ``menu_price``, ``shown_at``
    and ``difference`` are null.

    Lines and showings are brought together by product and day, with the price
    that each day starts with carried over from the day before, so that neither
    pairs of them nor all lines of a popular dish ever meet in one task.
    """
    seen = stored.select("order_date", F.explode("order_products.product").alias("p")).where(F.col("p.price").isNotNull())
    shown = seen.groupBy(id_key("p.id").alias("key"), F.col("order_date").alias("at")).agg(F.max("p.price").alias("menu_price"))
    shown = shown.where(F.col("key").isNotNull()).select("key", "at", F.struct(F.col("at").alias("shown_at"), "menu_price").alias("shown"))
    lines = orders.select(F.col("id").alias("order_id"), "order_date", F.posexplode("order_products").alias("position", "line"))
    sold = lines.where(F.col("line.product").isNotNull()).select(
        id_key("line.product.id").alias("key"),
        F.col("order_date").alias("at"),
        F.struct("order_id", F.col("position").cast("int").alias("position"), F.col("line.product.id").alias("product_id"), "line.price").alias("sold"),
    )
    both = shown.unionByName(sold, allowMissingColumns=True).withColumn("day", wall_date("at"))

    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("key", "day").agg(F.max("shown").alias("latest"))  # the latest showing of a day is its largest
    carried = days.select("key", "day", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    # at the same moment, what is shown comes before what is sold
    so_far = Window.partitionBy("key", "day").orderBy("at", F.col("sold").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    valid = both.withColumn("today", F.last("shown", ignorenulls=True).over(so_far)).where(F.col("sold").isNotNull())
    priced = valid.join(carried, [valid["key"].eqNullSafe(carried["key"]), valid["day"].eqNullSafe(carried["day"])]).select(
        "sold.*", F.coalesce("today", "carried").alias("menu")
    )
    difference = (F.col("price") - F.col("menu.menu_price")).cast("decimal(19,2)")
    return priced.select("order_id", "position", "product_id", "price", "menu.menu_price", "menu.shown_at", difference.alias("difference"))
