SELECT
    (3 - bit_count(grouping(region_name, spend_year, spend_category)))::INTEGER AS depth,
    region_name, spend_year, spend_category,
    count(*) AS row_count,
    sum(s.budget_gbp)::DECIMAL(28, 2) AS budget_gbp,
    sum(s.actual_spend_gbp)::DECIMAL(28, 2) AS actual_spend_gbp,
    (sum(s.actual_spend_gbp) - sum(s.budget_gbp))::DECIMAL(28, 2) AS variance_gbp,
    100 * (sum(s.actual_spend_gbp) / nullif(sum(s.budget_gbp), 0)) AS pct_utilised
FROM ${clean_spending} s
WHERE s.budget_gbp IS NOT NULL AND s.actual_spend_gbp IS NOT NULL
GROUP BY ROLLUP (region_name, spend_year, spend_category)
HAVING count(*) > 0
