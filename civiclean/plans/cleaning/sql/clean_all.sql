SELECT 'clean_region' AS name, 'table' AS kind, count(*) AS row_count FROM ${clean_region}
UNION ALL SELECT 'clean_local_authorities', 'table', count(*) FROM ${clean_local_authorities}
UNION ALL SELECT 'clean_spending', 'table', count(*) FROM ${clean_spending}
UNION ALL SELECT 'clean_road_conditions', 'table', count(*) FROM ${clean_road_conditions}
UNION ALL SELECT 'clean_deprivation', 'table', count(*) FROM ${clean_deprivation}
UNION ALL SELECT 'clean_projects', 'table', count(*) FROM ${clean_projects}
UNION ALL SELECT 'rank_duplicates', 'check', count(*) FROM ${rank_duplicates}
UNION ALL SELECT 'check_whitespace', 'check', count(*) FROM ${check_whitespace}
UNION ALL SELECT 'check_date_order', 'check', count(*) FROM ${check_date_order}
UNION ALL SELECT 'flag_duration_gap', 'check', count(*) FROM ${flag_duration_gap}
UNION ALL SELECT 'check_forbidden_in_status', 'check', count(*) FROM ${check_forbidden_in_status}
UNION ALL SELECT 'check_progress_in_status', 'check', count(*) FROM ${check_progress_in_status}
UNION ALL SELECT 'check_out_of_range', 'check', count(*) FROM ${check_out_of_range}
UNION ALL SELECT 'check_required_in_status', 'check', count(*) FROM ${check_required_in_status}
UNION ALL SELECT 'orphan_rows', 'check', count(*) FROM ${orphan_rows}
UNION ALL
SELECT 'duplicate_keys_' || table_name, 'check', count(occurence)
FROM unnest(['infrastructure_spending', 'road_conditions', 'deprivation_score', 'projects_register']) t(table_name)
LEFT JOIN ${duplicate_keys} USING (table_name)
GROUP BY table_name
