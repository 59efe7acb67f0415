-- Per catalog product: distinct lines, lines priced unlike the catalog, price range.
WITH l AS (SELECT DISTINCT order_id, line_no, id, price, quantity, product_id FROM order_lines),
c AS (SELECT lower(id) AS k, min({'id': id, 'name': name, 'price': price}) AS p FROM menu_products GROUP BY 1)
SELECT c.k AS product_id, count(*) AS lines,
       count(*) FILTER (WHERE l.price <> c.p.price) AS off_catalog_lines,
       min(l.price) AS min_line_price, max(l.price) AS max_line_price,
       any_value(c.p.price) AS catalog_price
FROM l JOIN c ON lower(l.product_id) = c.k
GROUP BY c.k
