SELECT table_name, column_name, count(*) AS cells, min(value) AS example
FROM ${raw_cells}
WHERE regexp_matches(value, '^ *[\t\r\n\x{a0}]|[\t\r\n\x{a0}] *$')
GROUP BY ALL
