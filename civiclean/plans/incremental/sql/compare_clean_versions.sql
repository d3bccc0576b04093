SELECT 'councils' AS table_name, * FROM ${version_changes: ${clean_local_authorities}, ${upsert_councils}, council_id}
UNION ALL
SELECT 'spending', * FROM ${version_changes: ${clean_spending}, ${merge_spending_corrections}, spend_id}
UNION ALL
SELECT 'projects', * FROM ${version_changes: ${stage_projects}, ${upsert_projects}, project_id}
