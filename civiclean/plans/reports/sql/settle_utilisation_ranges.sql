WITH RECURSIVE steps AS (
    SELECT spend_category, 0 AS rounds, count(*) AS size, list(${in_units: pct_budget_utilised, 10}) AS tenths
    FROM ${clean_spending}
    WHERE spend_category IS NOT NULL AND pct_budget_utilised IS NOT NULL
    GROUP BY spend_category
    UNION ALL
    SELECT
        spend_category, rounds + 1, size,
        [x FOR x IN tenths IF (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)] AS rest
    FROM (SELECT *, len(tenths) AS n, list_sum(tenths) AS s, list_sum([x * x FOR x IN tenths]) AS q FROM steps)
    WHERE len(rest) < n
)
SELECT
    spend_category, rounds,
    len(tenths) AS kept,
    size - kept AS discarded,
    ${from_units: list_min(tenths), 0.1, 10, 1} AS low,
    ${from_units: list_max(tenths), 0.1, 10, 1} AS high,
    list_sum(tenths) / kept / 10 AS mean_pct
FROM steps
QUALIFY rounds = max(rounds) OVER (PARTITION BY spend_category)
