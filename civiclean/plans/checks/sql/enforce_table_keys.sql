SELECT 'clean_region' AS table_name, * FROM ${region_outcomes}
UNION ALL
SELECT 'clean_local_authorities', * FROM ${council_outcomes}
UNION ALL
SELECT 'clean_spending', *
FROM ${key_outcomes: ${clean_spending}, spend_id, council_id, parent_key IN (FROM ${kept_councils}), 0}
UNION ALL
SELECT 'clean_road_conditions', *
FROM ${key_outcomes: ${clean_road_conditions}, record_id, council_id, parent_key IN (FROM ${kept_councils}), 0}
UNION ALL
SELECT 'clean_deprivation', *
FROM ${key_outcomes: ${clean_deprivation}, council_id, council_id, parent_key IN (FROM ${kept_councils}), reference_year}
UNION ALL
SELECT 'clean_projects', *
FROM ${key_outcomes: ${clean_projects}, project_id, council_id, parent_key IN (FROM ${kept_councils}), 0}
