-- The line table with exact repeated rows once.
SELECT DISTINCT order_id, line_no, id, price, quantity, product_id FROM order_lines
