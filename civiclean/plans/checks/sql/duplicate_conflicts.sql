SELECT
    project_id,
    count(*) AS copies,
    count(DISTINCT p) AS versions,
    array_to_string(
        [
            name FOR name IN json_keys(first(to_json(p)))
            IF len(list_distinct([(v -> name)::VARCHAR FOR v IN list(to_json(p))])) > 1
        ],
        ','
    ) AS conflicting_columns
FROM ${stage_projects} p
GROUP BY project_id
HAVING count(project_id) > 1
