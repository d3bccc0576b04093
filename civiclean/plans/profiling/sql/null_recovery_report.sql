SELECT
    concat(if(w.b IS NULL, '-', 'B'), if(w.a IS NULL, '-', 'A'), if(w.v IS NULL, '-', 'V'), if(w.p IS NULL, '-', 'P'))
        AS pattern,
    count(*) AS row_count,
    sum(known - list_count([w.b, w.a, w.v, w.p]))::BIGINT AS cells_filled,
    count(*) FILTER (known = 4) AS rows_complete
FROM (
    SELECT w, list_count([budget_gbp, actual_spend_gbp, variance_gbp, pct_budget_utilised]) AS known
    FROM ${spending_from: ${worked_spending}}
)
GROUP BY pattern
