SELECT
    line_id, well_formed,
    f[1] AS column1, f[2] AS council_id, f[3] AS council_name, f[4] AS region_name, f[5] AS spend_year,
    f[6] AS spend_category, f[7] AS budget_gbp, f[8] AS actual_spend_gbp, f[9] AS variance_gbp,
    f[10] AS pct_budget_utilised, f[11] AS spend_per_capita_gbp, f[12] AS funding_source
FROM (
    SELECT
        line_id,
        regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1) AS fields,
        len(fields) = 12 AND array_to_string(fields, ',') = line AS well_formed,
        if(well_formed, [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '') FOR x IN fields], NULL) AS f
    FROM (SELECT *, if(suffix(line_text, chr(13)), line_text[:-2], line_text) AS line FROM spending_csv_lines)
    WHERE line_no <> 1 AND line <> ''
)
