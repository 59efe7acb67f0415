-- Batches of the nested store with order and line counts and date range.
SELECT batch_id, count(*) AS orders, CAST(sum(len(order_products)) AS BIGINT) AS lines,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       starts_with(batch_id, 'stream-') AS streamed
FROM stored_orders GROUP BY batch_id
