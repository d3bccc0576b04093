SELECT
    spend_id, budget_gbp, actual_spend_gbp, variance_gbp, pct_budget_utilised,
    ${from_units: w.implied_a, 0.01, 18, 2} AS candidate_actual_gbp
FROM ${spending_from: ${worked_spending}}
