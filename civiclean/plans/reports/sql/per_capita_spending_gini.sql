WITH per_head AS (SELECT *, spent / population_2021 AS amount FROM ${yearly_spend} WHERE spent > 0)
SELECT
    a.region_name, a.spend_year,
    count(DISTINCT a.council_id) AS councils,
    avg(a.amount) AS mean_per_head,
    sum(abs(a.amount - b.amount)) / (2 * councils * councils * mean_per_head) AS gini
FROM per_head a JOIN per_head b ON a.region_name IS NOT DISTINCT FROM b.region_name AND a.spend_year = b.spend_year
GROUP BY a.region_name, a.spend_year
HAVING councils > 1
