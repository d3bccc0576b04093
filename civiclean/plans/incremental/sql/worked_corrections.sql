SELECT * FROM ${spending_workings: ${read_raw_csv}}
WHERE column1 IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY trim(column1, ' '))
