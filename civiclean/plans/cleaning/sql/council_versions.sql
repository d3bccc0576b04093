-- Every row of the council table $1, cleaned, with its raw values and its place among the council's rows.
SELECT *, row_number() OVER (
    PARTITION BY council_id
    ORDER BY year_established DESC NULLS LAST, population_2021 DESC NULLS LAST, council_name, region_id,
        region_name, country, area_sq_km, urban_rural_classification, deprivation_band, imd_rank, raw
) AS place
FROM (
    SELECT
        ${trimmed: council_id} AS council_id,
        if(upper(rtrim(council_name, ' ')) = 'LEICESTER CITY COUNCIL', 'Leicester City Council', council_name)
            AS council_name,
        ${trimmed: region_id} AS region_id,
        ${region_of: region_name} AS region_name,
        ${trimmed: country} AS country,
        ${as_grouped_integer: population_2021} AS population_2021,
        ${as_decimal: area_sq_km, 10, 1} AS area_sq_km,
        ${trimmed: urban_rural_classification} AS urban_rural_classification,
        deprivation_band,
        ${as_integer: imd_rank} AS imd_rank,
        ${as_integer: year_established} AS year_established,
        raw
    FROM $1 raw
)
