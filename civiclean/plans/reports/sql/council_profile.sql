SELECT c.council_id, c.region_name, c.population_2021, s.*, r.*, d.*, p.*
FROM ${clean_local_authorities} c,
LATERAL (
    SELECT count(*) AS spending_rows, sum(actual_spend_gbp)::DECIMAL(28, 2) AS actual_spend_gbp
    FROM ${clean_spending} WHERE council_id = c.council_id
) s,
LATERAL (
    SELECT count(*) AS good_surveys, sum(avg_condition_score) / count(*) AS mean_road_score
    FROM ${clean_road_conditions} WHERE council_id = c.council_id AND survey_quality_flag = 'Good'
) r,
LATERAL (
    SELECT first(overall_imd_score ORDER BY reference_year DESC NULLS LAST, overall_imd_score DESC) AS imd_score
    FROM ${clean_deprivation} WHERE council_id = c.council_id AND imd_score_quality_flag = 'Valid'
) d,
LATERAL (
    SELECT count(*) AS projects, count(*) FILTER (status = 'Delayed') AS delayed_projects
    FROM ${clean_projects} WHERE council_id = c.council_id
) p
WHERE c.council_id IS NOT NULL
