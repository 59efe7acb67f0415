-- Header orders whose stored total is not exactly the sum of their distinct line prices.
WITH l AS (SELECT DISTINCT order_id, line_no, id, price, quantity, product_id FROM order_lines),
t AS (SELECT lower(order_id) AS k, sum(price) AS s FROM l GROUP BY 1),
x AS (SELECT h.id, h.total_price, CAST(coalesce(t.s, 0) AS DECIMAL(28,2)) AS line_total
      FROM order_headers h LEFT JOIN t ON lower(h.id) = t.k)
SELECT id, total_price, line_total, CAST(total_price - line_total AS DECIMAL(29,2)) AS difference
FROM x WHERE total_price <> line_total
