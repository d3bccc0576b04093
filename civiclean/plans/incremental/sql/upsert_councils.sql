SELECT
    now.*,
    CASE WHEN old IS NULL THEN 'inserted' WHEN old IS DISTINCT FROM now THEN 'updated' ELSE 'unchanged' END AS outcome
FROM ${best_councils: ${all_council_rows}} now
LEFT JOIN (SELECT council_id AS id, old FROM ${clean_local_authorities} old) ON id IS NOT DISTINCT FROM now.council_id
