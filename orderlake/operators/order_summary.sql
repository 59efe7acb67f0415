-- Flagship listing: customer, distinct line count, line total and cents per header order.
WITH l AS (SELECT DISTINCT order_id, line_no, id, price, quantity, product_id FROM order_lines),
t AS (SELECT lower(order_id) AS k, count(*) AS n, sum(price) AS s FROM l GROUP BY 1)
SELECT h.id, h.customer_name,
       CAST(coalesce(t.n, 0) AS BIGINT) AS line_count,
       CAST(coalesce(t.s, 0) AS DECIMAL(28,2)) AS line_total,
       CAST(coalesce(t.s, 0) * 100 AS BIGINT) AS total_cents
FROM order_headers h LEFT JOIN t ON lower(h.id) = t.k
