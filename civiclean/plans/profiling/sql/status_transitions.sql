WITH changes AS (
    SELECT DISTINCT
        update_id, changed_at, trim(project_id, ' ') AS project_id, change_type = 'delete' AS deleted,
        ${as_status: status} AS to_status
    FROM project_updates
    WHERE project_id IS NOT NULL
),
moves AS (
    SELECT project_id, lag(to_status) OVER history AS from_status, to_status
    FROM changes
    WINDOW history AS (PARTITION BY project_id ORDER BY changed_at, update_id)
    QUALIFY NOT deleted AND NOT lag(deleted) OVER history AND from_status IS DISTINCT FROM to_status
),
stages (status, stage) AS (VALUES ('Planning', 0), ('Ongoing', 1), ('Delayed', 1), ('Completed', 2))
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT project_id) AS projects, t.stage < f.stage AS goes_back
FROM moves
LEFT JOIN stages f ON f.status = from_status
LEFT JOIN stages t ON t.status = to_status
GROUP BY ALL
