SELECT
    measure, scope, region_name, count(*) AS councils, sum(w)::BIGINT AS population, any_value(mean_y) AS mean_value,
    if(min(imd_score) = max(imd_score), NULL, sum(w * (x - mean_x) * (y - mean_y)) / sum(w * (x - mean_x) ^ 2)) AS gap
FROM (
    SELECT *, sum(w * x) OVER whole / sum(w) OVER whole AS mean_x, sum(w * y) OVER whole / sum(w) OVER whole AS mean_y
    FROM (
        SELECT
            *,
            (sum(w) OVER (whole ORDER BY imd_score)
                - sum(w) OVER (PARTITION BY measure, scope, region_name, imd_score) / 2) / sum(w) OVER whole AS x
        FROM (
            SELECT
                measure, scope, if(scope = 'all', NULL, region_name) AS region_name, imd_score, population_2021 AS w,
                CASE measure
                    WHEN 'road_score' THEN mean_road_score
                    WHEN 'delayed_share' THEN delayed_projects / nullif(projects, 0)
                    ELSE actual_spend_gbp::DOUBLE / population_2021
                END AS y
            FROM
                ${council_profile},
                unnest(['road_score', 'delayed_share', 'spend_per_head']) m(measure),
                unnest(['region', 'all']) s(scope)
            WHERE imd_score IS NOT NULL AND population_2021 > 0 AND y IS NOT NULL
        )
        WINDOW whole AS (PARTITION BY measure, scope, region_name)
    )
    WINDOW whole AS (PARTITION BY measure, scope, region_name)
)
GROUP BY measure, scope, region_name
