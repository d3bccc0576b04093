SELECT * EXCLUDE (s) FROM ${flagged_from: ${stage_projects}}
