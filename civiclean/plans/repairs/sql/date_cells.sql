SELECT
    table_name, column_name,
    trim(id, ' ') AS row_key,
    trim(council_id, ' ') AS council_id,
    raw_text,
    ${date_in_style: raw_text, day_first} AS parsed_date,
    ${date_in_style: raw_text, month_first} AS repaired_date
FROM (
    SELECT 'road_conditions' AS table_name, record_id AS id, council_id, survey_date FROM road_conditions
    UNION ALL BY NAME
    SELECT 'projects_register' AS table_name, project_id AS id, council_id, COLUMNS('_date$') FROM projects_register
) UNPIVOT (raw_text FOR column_name IN (COLUMNS('_date$')))
