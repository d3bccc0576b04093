SELECT spend_id, council_id, spend_category, spend_year, spend_per_capita_gbp, q1, q3
FROM ${clean_spending}
JOIN (
    SELECT
        spend_category, spend_year,
        list_sort(list(spend_per_capita_gbp))[(count(*) + 3) // 4] AS q1,
        list_sort(list(spend_per_capita_gbp))[(3 * count(*) + 3) // 4] AS q3
    FROM ${clean_spending}
    WHERE spend_per_capita_gbp IS NOT NULL
    GROUP BY spend_category, spend_year
) USING (spend_category, spend_year)
WHERE spend_per_capita_gbp NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
