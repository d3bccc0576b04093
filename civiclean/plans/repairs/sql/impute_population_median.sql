SELECT
    council_id,
    coalesce(recorded, peers, region, everyone) AS population_2021,
    CASE
        WHEN recorded IS NOT NULL THEN 'recorded'
        WHEN peers IS NOT NULL THEN 'peers'
        WHEN region IS NOT NULL THEN 'region'
        WHEN everyone IS NOT NULL THEN 'all'
        ELSE 'none'
    END AS basis
FROM (
    SELECT
        council_id,
        if(population_2021 > 0, population_2021, NULL) AS recorded,
        quantile_disc(recorded, 0.5) OVER (PARTITION BY region_name, urban_rural_classification) AS peers,
        quantile_disc(recorded, 0.5) OVER (PARTITION BY region_name) AS region,
        quantile_disc(recorded, 0.5) OVER () AS everyone
    FROM ${clean_local_authorities}
    WHERE council_id IS NOT NULL
)
