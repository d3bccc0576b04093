SELECT
    column1 AS spend_id,
    'variance' AS rule_name,
    ${from_units: v, 0.01, 28, 2} AS recorded,
    ${from_units: (a - b), 0.01, 28, 2} AS expected
FROM ${worked_spending}
WHERE abs(v - (a - b)) > 1
UNION ALL
SELECT column1, 'utilisation', ${from_units: p, 0.1, 28, 2}, ${from_units: implied_p, 0.1, 28, 2}
FROM ${worked_spending}
WHERE a + b IS NOT NULL AND abs(p - implied_p) > 1
