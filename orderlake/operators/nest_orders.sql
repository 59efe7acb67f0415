-- Nested orders from the flat tables, lines in line order with catalog products.
WITH l AS (SELECT DISTINCT order_id, line_no, id, price, quantity, product_id FROM order_lines),
lp AS (SELECT l.*, CASE WHEN p.id IS NOT NULL THEN {'id': p.id, 'name': p.name, 'price': p.price} END AS product
       FROM l LEFT JOIN menu_products p ON lower(p.id) = lower(l.product_id)),
g AS (SELECT lower(order_id) AS k,
             list({'id': id, 'price': price, 'quantity': quantity, 'product': product}
                  ORDER BY line_no, id, price, quantity, product_id, order_id) AS order_products
      FROM lp GROUP BY 1)
SELECT h.id, h.customer_name, h.customer_address, h.customer_phone_number,
       coalesce(g.order_products, []) AS order_products, h.total_price, h.order_date, h.status
FROM order_headers h LEFT JOIN g ON lower(h.id) = g.k
