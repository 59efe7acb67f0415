-- Per order day and folded status: stored orders and distinct raw spellings.
SELECT CAST(order_date AS DATE) AS order_day,
       CASE WHEN lower(trim(status)) <> '' THEN lower(trim(status)) END AS status,
       count(*) AS orders,
       count(DISTINCT status) AS spellings
FROM stored_orders GROUP BY 1, 2
