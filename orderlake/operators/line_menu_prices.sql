-- Lines of nested orders beside the price their product showed last in a stored order.
WITH shown AS (
  SELECT lower(p.product.id) AS k, order_date AS shown_at, max(p.product.price) AS menu_price
  FROM (SELECT order_date, unnest(order_products) AS p FROM stored_orders)
  WHERE p.product.price IS NOT NULL AND p.product.id IS NOT NULL GROUP BY 1, 2),
l AS (SELECT DISTINCT order_id, line_no, id, price, quantity, product_id FROM order_lines),
placed AS (
  SELECT h.id AS order_id, h.order_date, l.price, m.id AS product_id,
         CAST(row_number() OVER (PARTITION BY lower(l.order_id)
              ORDER BY line_no, l.id, l.price, quantity, l.product_id, l.order_id) - 1 AS INTEGER) AS position
  FROM l JOIN order_headers h ON lower(h.id) = lower(l.order_id)
  LEFT JOIN menu_products m ON lower(m.id) = lower(l.product_id))
SELECT order_id, position, product_id, price, menu_price, shown_at,
       CAST(price - menu_price AS DECIMAL(19, 2)) AS difference
FROM placed ASOF LEFT JOIN shown ON shown.k = lower(placed.product_id) AND shown.shown_at <= placed.order_date
WHERE product_id IS NOT NULL
