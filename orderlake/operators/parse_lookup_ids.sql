-- Typed lookup ids normalised to canonical GUIDs.
WITH d AS (SELECT DISTINCT lookup_id, order_id FROM id_lookups),
c AS (SELECT lookup_id, order_id AS raw_text,
             lower(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) AS t FROM d)
SELECT lookup_id, raw_text,
       CASE WHEN regexp_full_match(t, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN t END AS canonical,
       coalesce(regexp_full_match(t, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false) AS valid
FROM c
