SELECT
    table_name, column_name,
    count(value) AS filled,
    count(value) FILTER (NOT readable) AS lost,
    count(value) FILTER (NOT readable AND readable_bare AND column_name NOT LIKE '%date') AS recoverable
FROM (
    SELECT *, ${is_readable: value} AS readable, ${is_readable: translate(value,'£,%','')} AS readable_bare
    FROM ${typed_cells}
)
GROUP BY ALL
