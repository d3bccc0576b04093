SELECT
    trim(council_id, ' ') AS council_id,
    ${as_integer: reference_year} AS reference_year,
    score_name,
    if(score_name = 'income_deprivation', ${as_decimal: value, 10, 2}, ${as_decimal: value, 5, 2}) AS score,
    if(value IS NULL, 'Missing', 'Invalid') AS flag
FROM (
    SELECT * EXCLUDE (council_name, region_name, overall_imd_score, overall_imd_rank, deprivation_band)
    FROM deprivation_score
) UNPIVOT INCLUDE NULLS (value FOR score_name IN (COLUMNS(* EXCLUDE (council_id, reference_year))))
WHERE score IS NULL OR score NOT BETWEEN 0 AND 100
