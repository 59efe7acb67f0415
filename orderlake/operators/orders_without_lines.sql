-- Header orders that no line points to.
SELECT id, total_price, order_date, status FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE lower(l.order_id) = lower(h.id))
