SELECT project_id, council_id, council_name FROM ${stage_projects} s WHERE NOT ${is_listed: s.council_id}
