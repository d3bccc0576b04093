SELECT
    project_id,
    TRY_CAST(coalesce(b, c - v) AS DECIMAL(18, 2)) AS budget_gbp,
    TRY_CAST(coalesce(c, b + v) AS DECIMAL(18, 2)) AS actual_cost_gbp,
    TRY_CAST(coalesce(v, c - b) AS DECIMAL(18, 2)) AS cost_variance_gbp,
    CASE WHEN list_count([b, c, v]) = 2 AND list_count([budget_gbp, actual_cost_gbp, cost_variance_gbp]) = 3
        THEN if(b IS NULL, 'budget_gbp', if(c IS NULL, 'actual_cost_gbp', 'cost_variance_gbp'))
    END AS recovered
FROM (SELECT project_id, COLUMNS('_gbp$')::DECIMAL(20, 2) FROM ${stage_projects}) t(project_id, b, c, v)
