-- Lookups that hit a stored order or a flat header order, with the whole order.
WITH d AS (SELECT DISTINCT lookup_id, order_id FROM id_lookups),
c AS (SELECT lookup_id, lower(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) AS t FROM d),
v AS (SELECT lookup_id, t AS k FROM c
      WHERE regexp_full_match(t, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')),
l AS (SELECT DISTINCT order_id, line_no, id, price, quantity, product_id FROM order_lines),
lp AS (SELECT l.*, CASE WHEN p.id IS NOT NULL THEN {'id': p.id, 'name': p.name, 'price': p.price} END AS product
       FROM l LEFT JOIN menu_products p ON lower(p.id) = lower(l.product_id)),
g AS (SELECT lower(order_id) AS k,
             list({'id': id, 'price': price, 'quantity': quantity, 'product': product}
                  ORDER BY line_no, id, price, quantity, product_id, order_id) AS order_products
      FROM lp GROUP BY 1),
flat AS (SELECT lower(h.id) AS k, 'order_headers' AS found_in, h.customer_name, h.customer_address,
                h.customer_phone_number, coalesce(g.order_products, []) AS order_products,
                h.total_price, h.order_date, h.status
         FROM order_headers h LEFT JOIN g ON lower(h.id) = g.k),
st AS (SELECT lower(id) AS k, 'stored_orders' AS found_in, customer_name, customer_address,
              customer_phone_number, order_products, total_price, order_date, status FROM stored_orders),
found AS (SELECT * FROM st UNION ALL SELECT * FROM flat)
SELECT v.lookup_id, v.k AS order_id, f.found_in, f.customer_name, f.customer_address,
       f.customer_phone_number, f.order_products, f.total_price, f.order_date, f.status
FROM v JOIN found f ON f.k = v.k
