SELECT
    council_id, spend_year, spend_category, budget_gbp, actual_spend_gbp,
    count(DISTINCT trim(spend_id, ' ')) AS id_count,
    min(trim(spend_id, ' ')) AS first_id,
    (actual_spend_gbp * (id_count - 1))::DECIMAL(28, 2) AS excess_gbp
FROM ${clean_spending}
WHERE COLUMNS('council_id|spend_year|spend_category|budget_gbp|actual_spend_gbp') IS NOT NULL
GROUP BY council_id, spend_year, spend_category, budget_gbp, actual_spend_gbp
HAVING id_count > 1
