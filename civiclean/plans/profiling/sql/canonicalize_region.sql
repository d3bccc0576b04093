SELECT
    table_name,
    value AS raw_name,
    ${region_of: value} AS region_name,
    ${as_region: value, NULL} IS NOT NULL AS known,
    count(*) AS row_count
FROM ${raw_cells}
WHERE is_cell AND column_name = 'region_name' AND table_name <> 'raw_region'
GROUP BY table_name, value
