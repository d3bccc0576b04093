SELECT
    column1 AS spend_id,
    trim(w.council_id, ' ') AS council_id,
    ${per_head_with: old.population_2021} AS old_per_capita_gbp,
    ${per_head_with: now.population_2021} AS new_per_capita_gbp
FROM ${worked_spending} w
LEFT JOIN ${clean_local_authorities} old ON old.council_id = trim(w.council_id, ' ')
LEFT JOIN ${upsert_councils} now ON now.council_id = trim(w.council_id, ' ')
WHERE old_per_capita_gbp IS DISTINCT FROM new_per_capita_gbp
