SELECT
    region_id[:10] AS region_id,
    ${trimmed: region_name}[:50] AS region_name,
    country[:20] AS country,
    ${as_grouped_integer: total_population_2021} AS total_population_2021,
    ${as_grouped_integer: area_sq_km} AS area_sq_km,
    ${as_integer: num_local_authorities} AS num_local_authorities,
    ${as_grouped_integer: gdp_per_capita_gbp} AS gdp_per_capital_gbp
FROM raw_region
