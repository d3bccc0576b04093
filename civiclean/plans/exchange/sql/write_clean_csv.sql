SELECT
    table_name, column_name,
    count(*) FILTER (is_cell) AS row_count,
    count(*) FILTER (is_cell AND coalesce(value, 'NULL') = 'NULL') AS null_count,
    coalesce(sum(length(nullif(value, 'NULL'))), 0)::BIGINT AS total_chars
FROM ${clean_cells}
GROUP BY ALL
