SELECT spend_id, council_id, column_name, raw_text, recovered_value
FROM (
    SELECT
        spend_id, council_id,
        unnest(['budget_gbp', 'actual_spend_gbp', 'variance_gbp', 'pct_budget_utilised', 'spend_per_capita_gbp'])
            AS column_name,
        unnest([w.budget_gbp, w.actual_spend_gbp, w.variance_gbp, w.pct_budget_utilised, w.spend_per_capita_gbp])
            AS raw_text,
        unnest([budget_gbp, actual_spend_gbp, variance_gbp, pct_budget_utilised, spend_per_capita_gbp])
            AS recovered_value,
        unnest([w.budget, w.actual, w.difference, w.used, w.per_head]) AS recorded
    FROM ${spending_from: ${worked_spending}}
)
WHERE recorded IS NULL AND recovered_value IS NOT NULL
