SELECT
    project_id, column_name, raw_text,
    ${as_integer: raw_text} AS parsed_value,
    staged_value,
    if(parsed_value IS NULL, 'filled', 'overwritten') AS change_kind
FROM (
    SELECT
        project_id,
        unnest(['actual_duration_months', 'delay_months']) AS column_name,
        unnest([raw.actual_duration_months, raw.delay_months]) AS raw_text,
        unnest([actual_duration_months, delay_months]) AS staged_value
    FROM ${staged_from: projects_register}
)
WHERE parsed_value IS DISTINCT FROM staged_value
