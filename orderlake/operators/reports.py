"""Reports over the store and the flat export: daily, monthly and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.functions.ids import id_key
from orderlake.operators.joins import catalog_by_key
from orderlake.operators.nesting import distinct_lines
from orderlake.time import month_start, utc_date, wall_date

# Relative accuracy of the approximate distinct count (HyperLogLog++).
PHONES_RSD = 0.01
# Accuracy of the approximate percentiles: rank error about 1/accuracy.
QUANTILE_ACCURACY = 10_000


def daily_order_summary(orders: DataFrame) -> DataFrame:
    """Per calendar day of order_date: orders, lines, items and revenue
    (the stored totals, summed exactly)."""
    items = F.aggregate(
        F.col("order_products.quantity"), F.lit(0).cast("bigint"), lambda acc, q: acc + F.coalesce(q, F.lit(0))
    )
    return orders.groupBy(wall_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.size("order_products")).cast("bigint").alias("lines"),
        F.coalesce(F.sum(items), F.lit(0)).cast("bigint").alias("items"),
        F.sum("total_price").cast("decimal(38,2)").alias("revenue"),
    )


def product_daily_sales(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per (lower-case product id, order day): lines, quantity, amount.

    Distinct lines are first summed per (order, product) -- partial
    aggregation before the shuffle collapses big orders and the very popular
    dish -- then joined to their order's day and summed again. Lines of
    unknown orders drop out at the join.
    """
    per_order = (
        distinct_lines(lines)
        .groupBy("_ok", F.lower("product_id").alias("product_id"))
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("quantity").alias("_quantity"),
            F.sum("price").alias("_amount"),
        )
    )
    days = headers.select(id_key("id").alias("_ok"), wall_date("order_date").alias("order_day"))
    return (
        per_order.join(days, "_ok")
        .groupBy("product_id", "order_day")
        .agg(
            F.sum("_lines").cast("bigint").alias("lines"),
            F.sum("_quantity").cast("bigint").alias("quantity"),
            F.sum("_amount").cast("decimal(38,2)").alias("amount"),
        )
    )


def top_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products on the most distinct lines, with catalog name.

    Ties go to the smaller product id. The ranking is a bounded top-k
    (no global sort); only the k winners meet the catalog.
    """
    counts = (
        distinct_lines(lines).where(F.col("product_id").isNotNull())
        .groupBy(F.lower("product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    top = counts.orderBy(F.col("lines").desc(), F.col("product_id").asc()).limit(k)
    catalog = catalog_by_key(products)
    ranked = top.join(catalog, F.col("product_id") == F.col("_pk"), "left")
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("product_id").asc())).alias("top_rank"),
        "product_id",
        F.col("_product.name").alias("product_name"),
        "lines",
    )


def approx_order_total_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per order month: exact order count and approximate p50/p90/p99 of the
    stored totals. Each quantile is a total that occurs in that month."""
    q = F.percentile_approx("total_price", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.groupBy(month_start("order_date").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "order_month",
            "orders",
            F.col("_q")[0].cast("decimal(28,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(28,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(28,2)").alias("p99"),
        )
    )


def approx_distinct_phones_monthly(headers: DataFrame, rsd: float = PHONES_RSD) -> DataFrame:
    """Per order month: exact order count and approximate distinct phone
    texts (formats count apart). Fixed-size sketches merge map-side."""
    return headers.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_phone_number", rsd).alias("phones"),
    )


def store_batches(orders: DataFrame) -> DataFrame:
    """Per batch label: orders, lines, first and last order date, streamed."""
    return orders.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.size("order_products")).cast("bigint").alias("lines"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).withColumn("streamed", F.startswith(F.col("batch_id"), F.lit("stream-")))


def batch_date(batch_id: Column) -> Column:
    """The YYYY-MM-DD date inside a batch label; null if there is none."""
    return F.regexp_extract(batch_id, r"(\d{4}-\d{2}-\d{2})", 1).try_cast("date")


def late_loaded_orders(headers: DataFrame, stored: DataFrame) -> DataFrame:
    """Orders stored in a batch dated after their order day, with days late."""

    def late(df: DataFrame, source: str) -> DataFrame:
        days = F.datediff(batch_date(F.col("batch_id")), wall_date("order_date"))
        return (
            df.select("id", "batch_id", "order_date", days.alias("days_late"))
            .where(F.col("days_late") >= 1)
            .select("id", F.lit(source).alias("found_in"), "batch_id", "order_date", F.col("days_late").cast("int"))
        )

    return late(headers, "order_headers").unionByName(late(stored, "stored_orders"))


def ingest_reject_summary(outcomes: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """Per (UTC arrival day, outcome): distinct requests.

    ``outcomes`` holds one row per request with ``received_at`` and
    ``reject_reason`` (null when accepted).
    """
    return outcomes.groupBy(
        utc_date("received_at", session_time_zone).alias("arrival_day"),
        F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("outcome"),
    ).agg(F.count(F.lit(1)).alias("requests"))


def status_key(status: Column) -> Column:
    """Free-text status folded for counting: trimmed, lower case; blank is null."""
    folded = F.lower(F.trim(status))
    return F.when(folded != F.lit(""), folded)


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Per order day and folded status: orders and how many spellings of
    that status occur (``Pending``, ``pending``, ``Pending `` are one status
    spelled three ways). A null or blank status forms its own group."""
    return orders.groupBy(wall_date("order_date").alias("order_day"), status_key(F.col("status")).alias("status")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("status").alias("spellings"),
    )


def line_price_drift(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog product: distinct lines, lines priced unlike the catalog,
    and the lowest and highest line price next to the catalog price.

    A line's price is its own amount and may legitimately differ from the
    product's list price; this shows how far it does. Lines whose product is
    not in the catalog are left out. The catalog is broadcast after a size
    check, and the aggregation combines map-side, so the very popular dish
    is never counted in one place.
    """
    catalog = catalog_by_key(products)
    known = distinct_lines(lines).join(catalog, F.lower("product_id") == F.col("_pk"))
    return known.groupBy(F.col("_pk").alias("product_id")).agg(
        F.first(F.col("_product.price")).alias("catalog_price"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("price") != F.col("_product.price"), F.lit(1))).alias("off_catalog_lines"),
        F.min("price").alias("min_line_price"),
        F.max("price").alias("max_line_price"),
    ).select("product_id", "lines", "off_catalog_lines", "min_line_price", "max_line_price", "catalog_price")


def line_price_drift_monthly(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`line_price_drift` per month of the order's date, to see when prices moved.

    Lines whose order is not in ``headers`` are left out too.
    """
    priced = distinct_lines(lines).join(catalog_by_key(products), id_key("product_id") == F.col("_pk"))
    months = headers.select(id_key("id").alias("_order"), month_start("order_date").alias("order_month"))
    known = priced.join(months, id_key("order_id") == F.col("_order"))
    catalog_price = F.col("_product.price")
    return known.groupBy(F.col("_product.id").alias("product_id"), "order_month", catalog_price.alias("catalog_price")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("price") != catalog_price, F.lit(1))).alias("changed_lines"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def phone_key(phone: Column) -> Column:
    """The digits of a phone number without the country code 1; null without digits."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(digits.rlike("^1[0-9]{10}$"), F.substring(digits, 2, 10)).when(digits != "", digits)


def customer_directory(headers: DataFrame, stored: DataFrame) -> DataFrame:
    """Customers by phone number: latest name and address, number of orders and spending.

    Orders without a phone number share one row, which names nobody. They are
    first summed per phone and order time, so the walk-in customer's many
    orders never meet in one task.
    """
    columns = ["id", "customer_name", "customer_address", "customer_phone_number", "total_price", "order_date"]
    orders = stored.select(*columns, F.lit(0).alias("_source")).unionByName(headers.select(*columns, F.lit(1).alias("_source")))
    person = F.struct("customer_name", "customer_address")
    by_time = orders.groupBy(phone_key(F.col("customer_phone_number")).alias("phone"), "order_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_price").alias("spent"),
        F.min_by(person, F.struct("id", "_source")).alias("person"),
    )
    latest = F.max_by("person", "order_date")
    named = lambda field: F.when(F.col("phone").isNotNull(), latest.getField(field)).alias(field)
    return by_time.groupBy("phone").agg(
        named("customer_name"),
        named("customer_address"),
        F.sum("n").alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("spent").cast("decimal(38,2)").alias("spent"),
    )


def dishes_ordered_together(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Pairs of dishes that share an order, with the orders that hold both and each.

    Repeated lines count once. Only an order's distinct dishes are gathered:
    however many lines it has, they are no more than the menu holds. Pairs are
    counted before they are shuffled, so a dish in very many orders is no burden.
    """
    ordered = lines.select(id_key("order_id").alias("order"), id_key("product_id").alias("dish")).unionByName(
        stored.select(id_key("id").alias("order"), F.explode("order_products.product.id").alias("dish")).withColumn("dish", id_key("dish"))
    )
    baskets = ordered.where(F.col("dish").isNotNull()).groupBy("order").agg(F.array_sort(F.collect_set("dish")).alias("dishes"))
    each = baskets.select(F.explode("dishes").alias("dish")).groupBy("dish").agg(F.count(F.lit(1)).alias("n"))
    following = F.slice("dishes", F.col("at") + 2, F.size("dishes"))
    pairs = (
        baskets.select("dishes", F.posexplode("dishes").alias("at", "dish_a"))
        .select("dish_a", F.explode(following).alias("dish_b"))
        .groupBy("dish_a", "dish_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return (
        pairs.join(each.select(F.col("dish").alias("dish_a"), F.col("n").alias("orders_a")), "dish_a")
        .join(each.select(F.col("dish").alias("dish_b"), F.col("n").alias("orders_b")), "dish_b")
        .select("dish_a", "dish_b", "orders", "orders_a", "orders_b")
    )


def resubmitted_orders(accepted: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Orders that repeat one received at most ``window_minutes`` before.

    ``accepted`` has ``request_id``, ``received_at``, ``total_price`` as stored
    and ``content``, equal for requests that ask for the same. Requests are
    compared within spans of the window's length and with the last one of the
    span before, so that an order sent very often is spread over many tasks.
    """
    micros = F.unix_micros("received_at")
    length = window_minutes * 60_000_000
    sent = F.struct("received_at", "request_id")
    rows = accepted.withColumn("_span", F.floor(micros / length))
    last = rows.groupBy("content", (F.col("_span") + 1).alias("_span")).agg(F.max(sent).alias("_carried"))
    in_span = F.lag(sent).over(Window.partitionBy("content", "_span").orderBy("received_at", "request_id"))
    waited = micros - F.unix_micros("_previous.received_at")
    return (
        rows.withColumn("_in_span", in_span)
        .join(last, ["content", "_span"], "left")
        .withColumn("_previous", F.coalesce("_in_span", "_carried"))
        .where(waited <= length)
        .select(
            "request_id",
            "received_at",
            F.col("_previous.request_id").alias("previous_request_id"),
            F.floor(waited / 1_000_000).alias("seconds_after"),
            "total_price",
        )
    )
