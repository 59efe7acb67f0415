-- Distinct embedded products of the nested store.
WITH p AS (SELECT unnest(list_transform(order_products, lambda x: x.product)) AS p FROM stored_orders)
SELECT DISTINCT p.id AS id, p.name AS name, p.price AS price FROM p WHERE p IS NOT NULL
