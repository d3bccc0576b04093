SELECT g.record_id, g.council_id, g.road_type, g.survey_date, d.km AS filled_length_km, d.survey_date AS donor_date
FROM ${clean_road_conditions} g
ASOF LEFT JOIN (
    SELECT council_id, road_type, survey_date, max(total_road_length_km) AS km
    FROM ${clean_road_conditions}
    WHERE total_road_length_km IS NOT NULL AND survey_date IS NOT NULL
    GROUP BY ALL
) d ON g.council_id = d.council_id AND g.road_type = d.road_type AND g.survey_date >= d.survey_date
WHERE g.total_road_length_km IS NULL
