SELECT
    column_name,
    regexp_replace(regexp_replace(value, '[A-Za-z]+', 'A', 'g'), '[0-9]+', '9', 'g') AS shape,
    count(*) AS cells,
    min(value) AS example
FROM ${cells_of: projects_register}
WHERE value IS NOT NULL AND regexp_matches(column_name, '_(id|complete|date|gbp|months)$')
GROUP BY ALL
