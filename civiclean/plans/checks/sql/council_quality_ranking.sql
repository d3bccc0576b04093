SELECT
    c.council_id, c.region_name,
    count(kind) AS row_count,
    count(*) FILTER (bad AND kind = 'spending') AS bad_spending,
    count(*) FILTER (bad AND kind = 'road') AS bad_surveys,
    count(*) FILTER (bad AND kind = 'project') AS bad_projects,
    count(*) FILTER (bad) / nullif(row_count, 0) AS fault_share,
    if(row_count > 0, rank() OVER (PARTITION BY c.region_name ORDER BY fault_share DESC NULLS LAST), NULL)::INTEGER
        AS region_rank
FROM ${clean_local_authorities} c
LEFT JOIN (
    SELECT council_id, 'spending' AS kind,
        list_count([budget_gbp, actual_spend_gbp, variance_gbp, pct_budget_utilised]) < 4 AS bad
    FROM ${clean_spending}
    UNION ALL SELECT council_id, 'road', survey_quality_flag <> 'Good' FROM ${clean_road_conditions}
    UNION ALL SELECT council_id, 'project', status_duration_flag <> 'Valid' OR pct_complete_flag <> 'Valid'
    FROM ${clean_projects}
) r ON r.council_id = c.council_id
WHERE c.council_id IS NOT NULL
GROUP BY c.council_id, c.region_name
