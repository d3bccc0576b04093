-- The raw spending table $1 with its recorded measures (b, a and v in pence, p in tenths of a per cent)
-- and the candidate for each.
SELECT
    *,
    CASE
        WHEN a + v IS NOT NULL THEN a - v
        WHEN a + p IS NOT NULL THEN ${nearest_whole: 1000 * a, p}
        ELSE ${nearest_whole: 1000 * v, p - 1000}
    END AS implied_b,
    CASE
        WHEN b + v IS NOT NULL THEN b + v
        WHEN b + p IS NOT NULL THEN ${nearest_whole: b * p, 1000}
        WHEN v + p IS NOT NULL THEN ${nearest_whole: p * v, p - 1000}
        ELSE a
    END AS implied_a,
    CASE
        WHEN a + b IS NOT NULL THEN a - b
        WHEN a + p IS NOT NULL THEN ${nearest_whole: a * (p - 1000), p}
        ELSE ${nearest_whole: b * (p - 1000), 1000}
    END AS implied_v,
    CASE
        WHEN a + b IS NOT NULL THEN ${nearest_whole: 1000 * a, b}
        WHEN v + b IS NOT NULL THEN ${nearest_whole: 1000 * (v + b), b}
        ELSE ${nearest_whole: 1000 * a, a - v}
    END AS implied_p
FROM (
    SELECT *, ${in_units: budget, 100} AS b, ${in_units: actual, 100} AS a,
        ${in_units: difference, 100} AS v, ${in_units: used, 10} AS p
    FROM (
        SELECT
            *,
            ${as_money: budget_gbp} AS budget,
            ${as_money: actual_spend_gbp} AS actual,
            ${as_decimal: variance_gbp, 18, 2} AS difference,
            ${as_decimal: pct_budget_utilised, 10, 1} AS used,
            ${as_decimal: spend_per_capita_gbp, 10, 2} AS per_head
        FROM $1
    )
)
