SELECT table_name, stated AS council_id, min(c.council_id) AS listed_id, row_count
FROM (
    SELECT table_name, trim(value, ' ') AS stated, count(*) AS row_count
    FROM ${raw_cells}
    WHERE column_name = 'council_id'
    GROUP BY ALL
)
JOIN ${clean_local_authorities} c
    ON upper(trim(stated, e' \t\r\n' || chr(160))) = upper(trim(c.council_id, e' \t\r\n' || chr(160)))
GROUP BY table_name, stated, row_count
HAVING count(*) = 1 AND listed_id <> stated
