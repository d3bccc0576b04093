WITH yearly AS (
    SELECT
        region_name, road_type, survey_year,
        count(*) AS surveys,
        sum(avg_condition_score::DECIMAL(20, 3) * total_road_length_km) / sum(total_road_length_km) AS weighted_score,
        sum(maintenance_backlog_gbp)::DECIMAL(28, 2) AS backlog_gbp
    FROM ${clean_road_conditions}
    WHERE survey_quality_flag = 'Good' AND total_road_length_km > 0
        AND region_name IS NOT NULL AND road_type IS NOT NULL AND survey_year IS NOT NULL
    GROUP BY ALL
)
SELECT y.*, p.weighted_score AS previous_score
FROM yearly y
LEFT JOIN yearly p
    ON p.region_name = y.region_name AND p.road_type = y.road_type AND p.survey_year = y.survey_year::BIGINT - 1
