-- Products whose embedded copies disagree, against the catalog.
WITH p AS (SELECT unnest(list_transform(order_products, lambda x: x.product)) AS p FROM stored_orders),
d AS (SELECT DISTINCT p.id AS id, p.name AS name, p.price AS price FROM p WHERE p IS NOT NULL),
g AS (SELECT id, count(*) AS variants,
             list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names,
             list_sort(list_distinct(list(price))) AS prices
      FROM d GROUP BY id HAVING count(*) > 1)
SELECT g.id, g.variants, g.names, g.prices, m.name AS catalog_name, m.price AS catalog_price
FROM g LEFT JOIN menu_products m ON m.id = g.id
