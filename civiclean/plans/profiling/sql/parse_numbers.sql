SELECT
    value AS raw_text,
    count(*) AS cells,
    ${as_integer: value} AS as_integer,
    ${as_grouped_integer: value} AS as_grouped_integer,
    ${as_decimal: value, 10, 1} AS as_decimal,
    ${as_money: value} AS as_money
FROM (
    SELECT population_2021 AS value FROM local_authorities
    UNION ALL SELECT unnest([budget_gbp, variance_gbp]) FROM infrastructure_spending
    UNION ALL SELECT pct_complete FROM projects_register
)
WHERE value IS NOT NULL
GROUP BY value
