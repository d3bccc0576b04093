SELECT c.council_id, c.region_name, c.population_2021, spend_year, sum(actual_spend_gbp) AS spent
FROM ${clean_spending} s JOIN ${clean_local_authorities} c ON c.council_id = s.council_id
WHERE spend_year IS NOT NULL AND actual_spend_gbp IS NOT NULL AND c.population_2021 > 0
GROUP BY ALL
