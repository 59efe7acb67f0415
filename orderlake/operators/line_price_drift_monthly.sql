-- Per catalog product and order month: distinct lines, lines priced unlike the catalog, price range.
WITH l AS (SELECT DISTINCT order_id, line_no, id, price, quantity, product_id FROM order_lines)
SELECT p.id AS product_id, date_trunc('month', h.order_date)::DATE AS order_month, p.price AS catalog_price,
       count(*) AS lines, count(*) FILTER (WHERE l.price <> p.price) AS changed_lines,
       min(l.price) AS min_price, max(l.price) AS max_price
FROM l JOIN order_headers h ON lower(l.order_id) = lower(h.id)
JOIN menu_products p ON lower(l.product_id) = lower(p.id)
GROUP BY ALL
