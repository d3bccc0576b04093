SELECT * EXCLUDE (changed_at, received_at, change_type, raw)
FROM (
    SELECT * FROM ${stage_projects} p QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY p) = 1
    UNION ALL BY NAME SELECT * FROM ${staged_from: project_updates}
)
WHERE project_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
    AND change_type IS DISTINCT FROM 'delete'
