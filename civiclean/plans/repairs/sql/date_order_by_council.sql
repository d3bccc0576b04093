SELECT
    council_id,
    count(*) FILTER (repaired_date IS NULL) AS day_first,
    count(*) FILTER (parsed_date IS NULL) AS month_first,
    count(*) - day_first - month_first AS ambiguous,
    CASE sign(day_first - month_first) WHEN 1 THEN 'day_first' WHEN -1 THEN 'month_first' ELSE 'undecided' END
        AS verdict
FROM ${date_cells}
WHERE council_id IS NOT NULL AND parsed_date IS DISTINCT FROM repaired_date
GROUP BY council_id
