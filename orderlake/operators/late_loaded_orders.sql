-- Orders stored in a batch dated after their order day.
WITH a AS (
  SELECT id, 'order_headers' AS found_in, batch_id, order_date FROM order_headers
  UNION ALL
  SELECT id, 'stored_orders' AS found_in, batch_id, order_date FROM stored_orders),
b AS (SELECT *, CAST(regexp_extract(batch_id, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) - CAST(order_date AS DATE) AS d FROM a)
SELECT id, found_in, batch_id, order_date, CAST(d AS INTEGER) AS days_late FROM b WHERE d >= 1
