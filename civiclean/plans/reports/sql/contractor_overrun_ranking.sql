SELECT
    firm_key,
    count(*) AS projects,
    count(*) FILTER (delay_months > 0) AS late_projects,
    (sum(actual_cost_gbp) - sum(budget_gbp))::DECIMAL(28, 2) AS overrun_gbp,
    overrun_gbp / sum(budget_gbp) AS overrun_share,
    rank() OVER (ORDER BY overrun_gbp DESC) AS overrun_rank
FROM (SELECT *, ${as_firm_key: contractor} AS firm_key FROM ${stage_projects})
WHERE status ILIKE 'completed' AND budget_gbp > 0 AND actual_cost_gbp IS NOT NULL AND firm_key IS NOT NULL
GROUP BY firm_key
