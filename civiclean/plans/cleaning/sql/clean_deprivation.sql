SELECT
    ${trimmed: council_id} AS council_id,
    ${trimmed: council_name} AS council_name,
    ${region_of: region_name} AS region_name,
    ${as_integer: reference_year} AS reference_year,
    score AS overall_imd_score,
    if(d.overall_imd_score IS NULL, 'Missing', if(score BETWEEN 0 AND 100, 'Valid', 'Invalid'))
        AS imd_score_quality_flag,
    place AS overall_imd_rank,
    if(d.overall_imd_rank IS NULL, 'Missing', if(place BETWEEN 1 AND 100, 'Valid', 'Invalid'))
        AS imd_rank_quality_flag,
    ${trimmed: deprivation_band} AS deprivation_band,
    ${as_decimal: income_deprivation, 10, 2} AS income_deprivation,
    ${as_decimal: employment_deprivation, 5, 2} AS employment_deprivation,
    ${as_decimal: education_skills_and_trainin, 5, 2} AS education_skills_and_trainin,
    ${as_decimal: health_deprivation_and_disab, 5, 2} AS health_deprivation_and_disab,
    ${as_decimal: crime, 5, 2} AS crime,
    ${as_decimal: barriers_to_housing_and_serv, 5, 2} AS barriers_to_housing_and_serv,
    ${as_decimal: living_environment, 5, 2} AS living_environment,
    ${as_decimal: children_and_young_people, 5, 2} AS children_and_young_people,
    ${as_decimal: older_people, 5, 2} AS older_people,
    ${as_decimal: geographic_access_to_service, 5, 2} AS geographic_access_to_service
FROM (
    SELECT *, ${as_decimal: overall_imd_score, 5, 2} AS score, ${as_integer: overall_imd_rank} AS place
    FROM deprivation_score
) d
