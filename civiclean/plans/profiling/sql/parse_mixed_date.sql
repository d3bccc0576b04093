SELECT
    raw_text,
    count(*) AS cells,
    ${as_date: raw_text} AS parsed_date,
    CASE
        WHEN ${date_in_style: raw_text, iso} IS NOT NULL THEN 'iso'
        WHEN ${date_in_style: raw_text, day_first} IS NOT NULL THEN 'day_first'
        WHEN ${date_in_style: raw_text, month_first} IS NOT NULL THEN 'month_first'
        WHEN ${date_in_style: raw_text, name_first} IS NOT NULL THEN 'name_first'
        WHEN ${date_in_style: raw_text, day_name} IS NOT NULL THEN 'day_name'
    END AS style
FROM (SELECT raw_text FROM ${date_cells})
GROUP BY raw_text
