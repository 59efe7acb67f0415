-- Daily lookups: invalid, found in either order source, or missed.
WITH d AS (SELECT DISTINCT lookup_id, requested_at, order_id FROM id_lookups),
c AS (SELECT CAST(timezone('UTC', requested_at) AS DATE) AS lookup_day,
             lower(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) AS t FROM d),
v AS (SELECT lookup_day,
             CASE WHEN regexp_full_match(t, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN t END AS k
      FROM c),
known AS (SELECT lower(id) AS k FROM stored_orders UNION SELECT lower(id) FROM order_headers)
SELECT lookup_day, count(*) AS lookups,
       count(*) FILTER (WHERE v.k IS NULL) AS invalid,
       count(*) FILTER (WHERE v.k IS NOT NULL AND known.k IS NOT NULL) AS found,
       count(*) FILTER (WHERE v.k IS NOT NULL AND known.k IS NULL) AS missed
FROM v LEFT JOIN known ON v.k = known.k
GROUP BY lookup_day
