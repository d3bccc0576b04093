SELECT *, count(*) AS row_count
FROM (
    SELECT
        table_name,
        c.council_id,
        unnest(['council_name', 'region_name']) AS column_name,
        unnest([trim(r.council_name, ' '), ${region_of: r.region_name}]) AS stated_value,
        unnest([trim(c.council_name, ' '), c.region_name]) AS listed_value
    FROM (
        SELECT 'infrastructure_spending' AS table_name, * FROM infrastructure_spending
        UNION ALL BY NAME SELECT 'road_conditions' AS table_name, * FROM road_conditions
        UNION ALL BY NAME SELECT 'deprivation_score' AS table_name, * FROM deprivation_score
        UNION ALL BY NAME SELECT 'projects_register' AS table_name, * FROM projects_register
    ) r
    JOIN ${clean_local_authorities} c ON c.council_id = trim(r.council_id, ' ')
)
WHERE lower(stated_value) <> lower(listed_value)
GROUP BY ALL
