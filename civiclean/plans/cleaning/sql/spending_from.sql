-- Clean spending from the workings $1, with the whole row of the workings in w.
SELECT
    w.column1 AS spend_id,
    ${trimmed: w.council_id} AS council_id,
    ${trimmed: w.council_name} AS council_name,
    ${region_of: w.region_name} AS region_name,
    ${as_integer: w.spend_year} AS spend_year,
    ${trimmed: w.spend_category} AS spend_category,
    ${from_units: coalesce(b,implied_b), 0.01, 18, 2} AS budget_gbp,
    ${from_units: coalesce(a,implied_a), 0.01, 18, 2} AS actual_spend_gbp,
    ${from_units: coalesce(v,implied_v), 0.01, 18, 2} AS variance_gbp,
    ${from_units: coalesce(p,implied_p), 0.1, 10, 1} AS pct_budget_utilised,
    ${per_head_with: c.population_2021} AS spend_per_capita_gbp,
    ${trimmed: w.funding_source} AS funding_source,
    w
FROM $1 w
LEFT JOIN ${clean_local_authorities} c ON c.council_id = ${trimmed: w.council_id}
