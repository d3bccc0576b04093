SELECT project_id, actual_end_date, actual_duration_months, status
FROM ${stage_projects}
WHERE status ILIKE 'completed' AND (actual_end_date IS NULL OR planned_duration_months IS NULL)
