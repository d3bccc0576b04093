SELECT project_id, pct_complete, status FROM ${stage_projects} WHERE status ILIKE 'planning' AND pct_complete > 0
