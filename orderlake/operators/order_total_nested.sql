-- Per stored order: number of nested lines and the sum of their prices.
SELECT id,
       CAST(len(order_products) AS INTEGER) AS line_count,
       CAST(coalesce(list_sum(list_transform(order_products, lambda x: x.price)), 0) AS DECIMAL(28,2)) AS line_total
FROM stored_orders
