-- Per phone number: latest name and address, orders and spending over both order tables.
WITH o AS (
  SELECT id, customer_name, customer_address, customer_phone_number, total_price, order_date, 0 AS source FROM stored_orders
  UNION ALL
  SELECT id, customer_name, customer_address, customer_phone_number, total_price, order_date, 1 FROM order_headers
),
d AS (SELECT *, regexp_replace(coalesce(customer_phone_number, ''), '[^0-9]', '', 'g') AS digits FROM o),
p AS (
  SELECT *, CASE WHEN digits = '' THEN NULL WHEN length(digits) = 11 AND digits[1] = '1' THEN digits[2:] ELSE digits END AS phone
  FROM d
),
r AS (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY order_date DESC, id, source) AS n FROM p)
SELECT phone,
       max(customer_name) FILTER (WHERE n = 1 AND phone IS NOT NULL) AS customer_name,
       max(customer_address) FILTER (WHERE n = 1 AND phone IS NOT NULL) AS customer_address,
       count(*) AS orders, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       sum(total_price)::DECIMAL(38,2) AS spent
FROM r GROUP BY phone
