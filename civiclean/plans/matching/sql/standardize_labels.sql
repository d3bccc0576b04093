SELECT
    column_name, spelling,
    first(spelling) OVER (
        PARTITION BY column_name, lower(regexp_replace(spelling, ' +', ' ', 'g')) ORDER BY count(*) DESC, spelling
    ) AS standard,
    count(*) AS row_count
FROM (SELECT *, trim(value, ' ') AS spelling FROM ${raw_cells})
WHERE spelling <> '' AND (
    column_name IN ('spend_category', 'funding_source', 'road_type', 'project_type', 'status')
    OR (table_name = 'projects_register' AND column_name = 'council_name')
)
GROUP BY column_name, spelling
