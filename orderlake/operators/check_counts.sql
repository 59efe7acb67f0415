-- Stored orders and invalid lines against the empty-store expectation (0 and 0).
WITH l AS (SELECT DISTINCT order_id, line_no, id, price, quantity, product_id FROM order_lines),
inv AS (
  SELECT 1 FROM l WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE lower(h.id) = lower(l.order_id))
  UNION ALL
  SELECT 1 FROM l WHERE product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM menu_products p WHERE lower(p.id) = lower(l.product_id))),
a AS (SELECT 'orders' AS check_name, (SELECT count(*) FROM stored_orders) AS actual
      UNION ALL SELECT 'invalid_lines', (SELECT count(*) FROM inv))
SELECT check_name, CAST(actual AS BIGINT) AS actual, CAST(0 AS BIGINT) AS expected, actual = 0 AS ok FROM a
