-- Stored orders whose total differs from the sum of their nested line prices.
WITH x AS (
  SELECT id, batch_id, total_price,
         CAST(coalesce(list_sum(list_transform(order_products, lambda x: x.price)), 0) AS DECIMAL(28,2)) AS line_total
  FROM stored_orders)
SELECT id, batch_id, total_price, line_total, CAST(total_price - line_total AS DECIMAL(29,2)) AS difference
FROM x WHERE total_price <> line_total
