-- Pairs of dishes that share an order: orders with both, with the first and with the second.
WITH d AS (
  SELECT lower(order_id) AS o, lower(product_id) AS dish FROM order_lines WHERE product_id IS NOT NULL
  UNION
  SELECT lower(s.id), lower(l.product.id)
  FROM (SELECT id, unnest(order_products) AS l FROM stored_orders) s WHERE l.product.id IS NOT NULL
),
n AS (SELECT dish, count(*) AS orders FROM d GROUP BY dish),
pairs AS (SELECT a.dish AS dish_a, b.dish AS dish_b, count(*) AS orders FROM d a JOIN d b ON a.o = b.o AND a.dish < b.dish GROUP BY 1, 2)
SELECT dish_a, dish_b, pairs.orders, a.orders AS orders_a, b.orders AS orders_b
FROM pairs JOIN n a ON a.dish = dish_a JOIN n b ON b.dish = dish_b
