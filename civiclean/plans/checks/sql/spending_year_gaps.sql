WITH years AS (SELECT DISTINCT council_id, spend_year::BIGINT AS year FROM ${clean_spending})
SELECT
    a.council_id,
    (a.year + 1)::INTEGER AS first_missing,
    (min(b.year) - 1)::INTEGER AS last_missing,
    min(b.year) - a.year - 1 AS missing_years
FROM years a JOIN years b ON a.council_id = b.council_id AND a.year < b.year
GROUP BY a.council_id, a.year
HAVING missing_years > 0
