-- The ten products on the most distinct lines; ties by product id.
WITH l AS (SELECT DISTINCT order_id, line_no, id, price, quantity, product_id FROM order_lines),
c AS (SELECT lower(product_id) AS product_id, count(*) AS lines FROM l WHERE product_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY lines DESC, product_id ASC) AS top_rank FROM c)
SELECT CAST(r.top_rank AS INTEGER) AS top_rank, r.product_id, p.name AS product_name, r.lines
FROM r LEFT JOIN menu_products p ON lower(p.id) = r.product_id
WHERE r.top_rank <= 10
