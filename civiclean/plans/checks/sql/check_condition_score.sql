SELECT
    record_id, council_id,
    round(avg_condition_score, 3)::DECIMAL(17, 3) AS recorded_score,
    round(0.01 * pct_good_condition + 0.006 * pct_satisfactory + 0.0025 * pct_poor, 3)::DECIMAL(17, 3) AS implied_score
FROM ${typed_roads}
WHERE pct_good_condition + pct_satisfactory + pct_poor + pct_very_poor = 100
    AND abs(recorded_score - implied_score) > 0.01
