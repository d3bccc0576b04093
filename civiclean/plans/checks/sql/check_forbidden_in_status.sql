SELECT project_id, actual_end_date, status
FROM ${stage_projects}
WHERE status ILIKE 'planning' AND actual_end_date IS NOT NULL
