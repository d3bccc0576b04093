SELECT table_name, trim(id, ' ') AS key_value, count(*) AS occurence
FROM (
    SELECT 'local_authorities' AS table_name, council_id AS id FROM local_authorities
    UNION ALL SELECT 'infrastructure_spending', column1 FROM infrastructure_spending
    UNION ALL SELECT 'road_conditions', record_id FROM road_conditions
    UNION ALL SELECT 'deprivation_score', council_id FROM deprivation_score
    UNION ALL SELECT 'projects_register', project_id FROM projects_register
)
GROUP BY ALL
HAVING occurence >= 2
