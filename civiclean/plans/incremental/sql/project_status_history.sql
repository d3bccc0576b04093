WITH changes AS (
    SELECT DISTINCT
        update_id, changed_at, trim(project_id, ' ') AS project_id, change_type = 'delete' AS deleted,
        if(deleted, NULL, ${as_status: status}) AS status
    FROM project_updates
    WHERE project_id IS NOT NULL
),
runs AS (
    SELECT
        project_id, deleted, status, min(place) AS opens, count(*) AS updates,
        arg_min(update_id, place) AS first_update_id, min(changed_at) AS valid_from
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY project_id ORDER BY changed_at, update_id) AS place,
            row_number() OVER (PARTITION BY project_id, deleted, status ORDER BY changed_at, update_id) AS among_like
        FROM changes
    )
    GROUP BY project_id, deleted, status, place - among_like
)
SELECT
    first_update_id, project_id, status, valid_from,
    lead(valid_from) OVER (PARTITION BY project_id ORDER BY opens) AS valid_to,
    updates
FROM runs
QUALIFY NOT deleted
