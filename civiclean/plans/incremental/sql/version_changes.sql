-- How the table $2 differs from the table $1, by the id $3.
WITH
    stacked AS (
        SELECT 'old' AS version, trim($3, ' ') AS row_key, COLUMNS(*)::VARCHAR FROM $1
        UNION ALL BY NAME
        SELECT
            'new' AS version, trim($3, ' ') AS row_key,
            COLUMNS(lambda c: c NOT IN ('outcome', 'line_id', 'update_id'))::VARCHAR
        FROM $2
    ),
    whole_rows AS (
        SELECT
            row_key,
            list(cells ORDER BY cells) FILTER (version = 'old') AS old,
            list(cells ORDER BY cells) FILTER (version = 'new') AS new
        FROM (SELECT version, row_key, list_value(*COLUMNS(* EXCLUDE (version, row_key))) AS cells FROM stacked)
        GROUP BY row_key
    ),
    one_sided AS (
        SELECT DISTINCT row_key, name
        FROM stacked UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (version, row_key))))
        GROUP BY row_key, name, value
        HAVING min(version) = max(version)
    ),
    differing AS (
        SELECT row_key, string_agg(name, ',' ORDER BY list_position(names, name)) AS names
        FROM one_sided, (SELECT json_keys(to_json(s)) AS names FROM stacked s LIMIT 1)
        GROUP BY row_key
    )
SELECT
    w.row_key,
    CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    coalesce(len(old), 0) AS old_rows,
    coalesce(len(new), 0) AS new_rows,
    if(change_kind = 'changed', coalesce(names, ''), '') AS changed_columns
FROM whole_rows w LEFT JOIN differing d ON w.row_key IS NOT DISTINCT FROM d.row_key
WHERE old IS DISTINCT FROM new
