SELECT project_id, pct_complete FROM ${stage_projects} WHERE pct_complete NOT BETWEEN 0 AND 100
