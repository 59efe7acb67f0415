-- Line table of the nested store, with 0-based positions.
SELECT o.id AS order_id, CAST(i - 1 AS INTEGER) AS line_no,
       o.order_products[i].id AS id, o.order_products[i].price AS price,
       o.order_products[i].quantity AS quantity, o.order_products[i].product.id AS product_id
FROM stored_orders o, range(1, len(o.order_products) + 1) AS r(i)
