SELECT
    * REPLACE (
        ${trimmed: record_id} AS record_id,
        ${trimmed: council_id} AS council_id,
        ${trimmed: council_name} AS council_name,
        ${region_of: region_name} AS region_name,
        ${as_integer: survey_year} AS survey_year,
        ${trimmed: road_type} AS road_type,
        ${as_decimal: total_road_length_km, 10, 2} AS total_road_length_km,
        ${as_decimal: pct_good_condition, 10, 2} AS pct_good_condition,
        ${as_decimal: pct_satisfactory, 10, 2} AS pct_satisfactory,
        ${as_decimal: pct_poor, 10, 2} AS pct_poor,
        ${as_decimal: pct_very_poor, 10, 2} AS pct_very_poor,
        ${as_decimal: avg_condition_score, 21, 8} AS avg_condition_score,
        ${as_decimal: maintenance_backlog_gbp, 18, 2} AS maintenance_backlog_gbp,
        ${as_date: survey_date} AS survey_date
    )
FROM road_conditions
