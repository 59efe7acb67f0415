-- Per calendar day of the order date: orders, lines, items and stored revenue.
SELECT CAST(order_date AS DATE) AS order_day,
       count(*) AS orders,
       CAST(sum(len(order_products)) AS BIGINT) AS lines,
       CAST(coalesce(sum(coalesce(list_sum(list_transform(order_products, lambda x: x.quantity)), 0)), 0) AS BIGINT) AS items,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue
FROM stored_orders GROUP BY 1
