SELECT
    region_id,
    declared_councils,
    coalesce(councils, 0) AS listed_councils,
    declared_population,
    coalesce(people, 0)::BIGINT AS listed_population,
    listed_population - declared_population AS population_gap
FROM (
    SELECT region_id, max(num_local_authorities) AS declared_councils, max(total_population_2021) AS declared_population
    FROM ${clean_region} GROUP BY ALL
) FULL JOIN (
    SELECT region_id, count(*) AS councils, sum(population_2021) AS people FROM ${clean_local_authorities} GROUP BY ALL
) USING (region_id)
WHERE region_id IS NOT NULL
