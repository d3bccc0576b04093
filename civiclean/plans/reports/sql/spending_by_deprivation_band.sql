SELECT
    deprivation_band, spend_year,
    count(*) AS councils,
    sum(population_2021)::BIGINT AS population,
    sum(spent)::DECIMAL(28, 2) AS actual_spend_gbp,
    actual_spend_gbp / population AS spend_per_head
FROM ${yearly_spend}
JOIN (
    SELECT
        council_id,
        first(deprivation_band ORDER BY reference_year DESC NULLS LAST, deprivation_band) AS deprivation_band
    FROM ${clean_deprivation}
    WHERE deprivation_band IS NOT NULL
    GROUP BY council_id
) USING (council_id)
GROUP BY deprivation_band, spend_year
