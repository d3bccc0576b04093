SELECT flag_name, label, count(*) AS row_count, row_count / sum(row_count) OVER (PARTITION BY flag_name) AS share
FROM (
    SELECT COLUMNS('_flag$') FROM ${flag_council_rank}
    UNION ALL BY NAME SELECT COLUMNS('_flag$') FROM ${clean_deprivation}
    UNION ALL BY NAME SELECT COLUMNS('_flag$') FROM ${clean_road_conditions}
    UNION ALL BY NAME SELECT COLUMNS('_flag$') FROM ${flag_duration_gap}
    UNION ALL BY NAME SELECT COLUMNS('_flag$') FROM ${clean_projects}
) UNPIVOT (label FOR flag_name IN (COLUMNS(*)))
GROUP BY flag_name, label
