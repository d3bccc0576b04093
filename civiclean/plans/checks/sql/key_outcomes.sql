-- The rows of $1 with key $2 and parent key $3, of which those with $4 have a parent. $5 sorts before the columns.
SELECT
    row_key, parent_key, (len(cells) - list_count(cells))::INTEGER AS null_cells,
    CASE
        WHEN row_key IS NULL THEN 'no_key'
        WHEN NOT linked THEN 'orphan'
        WHEN row_number() OVER (PARTITION BY row_key, linked ORDER BY newest DESC NULLS LAST, t) > 1 THEN 'duplicate'
        ELSE 'kept'
    END AS outcome
FROM (
    SELECT *, coalesce($4, false) AS linked
    FROM (
        SELECT
            t, $5 AS newest, trim($2, ' ') AS row_key, trim($3, ' ') AS parent_key,
            list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells
        FROM $1 t
    )
)
