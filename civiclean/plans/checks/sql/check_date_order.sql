SELECT project_id, start_date, planned_end_date FROM ${stage_projects} WHERE start_date > planned_end_date
