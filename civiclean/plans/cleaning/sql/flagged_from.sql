-- Clean projects from the staged table $1, with the whole staged row in s.
SELECT
    project_id, council_id,
    if(${is_listed: s.council_id}, 'Valid', 'Invalid - Broken FK') AS council_fk_flag,
    council_name, region_name, project_type, project_name, start_date, planned_end_date,
    ${months_later: start_date, planned_duration_months} AS derived_planned_end_date,
    actual_end_date,
    ${months_later: start_date, actual_duration_months} AS derived_actual_end_date,
    budget_gbp, actual_cost_gbp, cost_variance_gbp, planned_duration_months, actual_duration_months, delay_months,
    ${as_status: status} AS status,
    coalesce(CASE lower(status)
        WHEN 'planning' THEN CASE
            WHEN actual_duration_months IS NOT NULL THEN 'Invalid - Actual Duration in Planning'
            WHEN actual_end_date IS NOT NULL THEN 'Invalid - Actual End date in Planning' END
        WHEN 'completed' THEN if(actual_end_date IS NULL, 'Incomplete Data Entry', NULL)
    END, 'Valid') AS status_duration_flag,
    primary_delay_reason, contractor, consultant, pct_complete,
    if(pct_complete IS NULL, 'Unknown', if(pct_complete BETWEEN 0 AND 100, 'Valid', 'Invalid')) AS pct_complete_flag,
    s
FROM $1 s
