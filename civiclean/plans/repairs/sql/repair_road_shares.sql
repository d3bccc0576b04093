WITH gaps AS (
    SELECT
        *,
        [pct_good_condition, pct_satisfactory, pct_poor, pct_very_poor] AS shares,
        if(list_count(shares) = 3 AND list_min(shares) >= 0 AND list_sum(shares) <= 100, 100 - list_sum(shares), NULL)
            ::DECIMAL(10, 2) AS rest,
        [coalesce(part, rest) FOR part IN shares] AS filled
    FROM ${clean_road_conditions}
)
SELECT
    * EXCLUDE (shares, rest, filled) REPLACE (
        filled[1] AS pct_good_condition,
        filled[2] AS pct_satisfactory,
        filled[3] AS pct_poor,
        filled[4] AS pct_very_poor,
        if(rest IS NULL, survey_quality_flag, 'Good') AS survey_quality_flag,
        coalesce(avg_condition_score, round((filled[1] + 0.6 * filled[2] + 0.25 * filled[3] + 0 * filled[4]) * 0.01, 3))
            ::DECIMAL(17, 3) AS avg_condition_score
    ),
    CASE
        WHEN rest IS NULL THEN NULL
        WHEN shares[1] IS NULL THEN 'pct_good_condition'
        WHEN shares[2] IS NULL THEN 'pct_satisfactory'
        WHEN shares[3] IS NULL THEN 'pct_poor'
        ELSE 'pct_very_poor'
    END AS recovered_share
FROM gaps
