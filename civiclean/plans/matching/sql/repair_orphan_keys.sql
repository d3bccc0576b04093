WITH asked AS (SELECT DISTINCT lower(trim(council_name, ' ')) AS name FROM ${orphan_rows}),
listed AS (SELECT council_id, lower(trim(council_name, ' ')) AS name FROM ${clean_local_authorities}),
closest AS (
    SELECT name, min(council_id) AS first_id, distance, count(*) AS councils
    FROM (
        SELECT
            a.name, l.council_id,
            if(levenshtein(a.name, l.name) <= 8, ${edit_distance: a.name, l.name}, NULL) AS distance
        FROM asked a JOIN listed l ON abs(length(a.name) - length(l.name)) <= 2
        WHERE a.name <> '' AND l.name <> '' AND l.council_id IS NOT NULL
    )
    WHERE distance <= 2
    GROUP BY name, distance
    QUALIFY distance = min(distance) OVER (PARTITION BY name)
)
SELECT
    o.*,
    if(councils = 1, first_id, NULL) AS matched_council_id,
    distance::INTEGER AS distance,
    coalesce(councils, 0) AS candidates
FROM ${orphan_rows} o LEFT JOIN closest ON name = lower(trim(o.council_name, ' '))
