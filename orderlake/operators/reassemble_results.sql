-- Stored-query results rebuilt from distinct fragments in piece order.
WITH f AS (SELECT DISTINCT result_id, seq, fragment, procedure_name FROM result_fragments)
SELECT result_id, min(procedure_name) AS procedure_name,
       CAST(count(DISTINCT seq) AS INTEGER) AS fragment_count,
       coalesce(string_agg(fragment, '' ORDER BY seq), '') AS document,
       (count(fragment) = count(*) AND min(seq) = 0 AND max(seq) = count(*) - 1
        AND count(DISTINCT seq) = count(*)) AS complete
FROM f GROUP BY result_id
