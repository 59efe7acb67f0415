-- Distinct lines pointing to an unknown order or an unknown product.
WITH l AS (SELECT DISTINCT order_id, line_no, id, price, quantity, product_id FROM order_lines)
SELECT order_id, line_no, id, product_id, 'unknown_order' AS reason FROM l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE lower(h.id) = lower(l.order_id))
UNION ALL
SELECT order_id, line_no, id, product_id, 'unknown_product' AS reason FROM l
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM menu_products p WHERE lower(p.id) = lower(l.product_id))
