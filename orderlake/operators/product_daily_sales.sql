-- Distinct lines of known orders per lower-case product id and order day.
WITH l AS (SELECT DISTINCT order_id, line_no, id, price, quantity, product_id FROM order_lines)
SELECT lower(l.product_id) AS product_id, CAST(h.order_date AS DATE) AS order_day,
       count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS quantity,
       CAST(sum(l.price) AS DECIMAL(38,2)) AS amount
FROM l JOIN order_headers h ON lower(l.order_id) = lower(h.id)
GROUP BY 1, 2
