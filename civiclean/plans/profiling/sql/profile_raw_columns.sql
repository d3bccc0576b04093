SELECT
    table_name, column_name,
    count(*) FILTER (is_cell) AS row_count,
    count(*) FILTER (is_cell AND value IS NULL) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
    count(*) FILTER (NOT regexp_full_match(value, ' *') AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value,
    max(frequency) AS top_count
FROM (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency FROM ${raw_cells})
GROUP BY table_name, column_name
