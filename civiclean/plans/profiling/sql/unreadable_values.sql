SELECT table_name, column_name, value AS raw_text, count(*) AS cells
FROM ${typed_cells}
WHERE value IS NOT NULL AND NOT ${is_readable: value}
GROUP BY ALL
