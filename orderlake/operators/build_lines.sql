-- Distinct flat lines shaped as nested lines with their catalog product.
WITH l AS (SELECT DISTINCT order_id, line_no, id, price, quantity, product_id FROM order_lines)
SELECT l.order_id, l.line_no,
       {'id': l.id, 'price': l.price, 'quantity': l.quantity,
        'product': CASE WHEN p.id IS NOT NULL THEN {'id': p.id, 'name': p.name, 'price': p.price} END} AS line
FROM l LEFT JOIN menu_products p ON lower(p.id) = lower(l.product_id)
