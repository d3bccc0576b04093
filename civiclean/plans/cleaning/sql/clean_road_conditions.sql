SELECT
    * EXCLUDE (avg_condition_score, maintenance_backlog_gbp, survey_date, shares, weighted),
    CASE shares = 100 WHEN true THEN 'Good' WHEN false THEN 'Bad Survey Input' ELSE 'Incomplete Data' END
        AS survey_quality_flag,
    round(coalesce(avg_condition_score, weighted), 3)::DECIMAL(17, 3)
        AS avg_condition_score,
    maintenance_backlog_gbp,
    survey_date
FROM (
    SELECT
        *,
        pct_good_condition + pct_satisfactory + pct_poor + pct_very_poor AS shares,
        (1 * pct_good_condition + 0.6 * pct_satisfactory + 0.25 * pct_poor + 0 * pct_very_poor) * 0.01 AS weighted
    FROM ${typed_roads}
)
