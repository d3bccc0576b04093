SELECT
    record_id, council_id, road_type, total_road_length_km,
    quantile_disc(total_road_length_km, 0.5) OVER road AS usual_length_km
FROM ${clean_road_conditions}
WHERE council_id IS NOT NULL AND road_type IS NOT NULL AND total_road_length_km > 0
WINDOW road AS (PARTITION BY council_id, road_type)
QUALIFY count(*) OVER road >= 3
    AND (2 * total_road_length_km > 3 * usual_length_km OR 3 * total_road_length_km < 2 * usual_length_km)
