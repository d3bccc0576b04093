WITH shares AS (
    SELECT
        spend_category, year,
        count(*) FILTER (own) OVER whole AS row_count,
        count(*) FILTER (NOT own) OVER whole AS previous_count,
        count(*) FILTER (own) OVER up_to / row_count - count(*) FILTER (NOT own) OVER up_to / previous_count AS gap
    FROM (SELECT *, spend_year + unnest([0, 1])::BIGINT AS year, unnest([true, false]) AS own FROM ${clean_spending})
    WHERE spend_category IS NOT NULL AND spend_year IS NOT NULL AND pct_budget_utilised IS NOT NULL
    WINDOW whole AS (PARTITION BY spend_category, year), up_to AS (whole ORDER BY pct_budget_utilised)
)
SELECT spend_category, year::INTEGER AS spend_year, row_count, previous_count, max(abs(gap)) AS drift
FROM shares
WHERE row_count > 0 AND previous_count > 0
GROUP BY ALL
