SELECT
    trim(council_id, ' ') AS council_id,
    place AS imd_rank,
    if(c.imd_rank IS NULL, 'Missing', if(place BETWEEN 1 AND 100, 'Valid', 'Invalid - Out of Range')) AS imd_rank_flag
FROM (SELECT *, ${as_integer: imd_rank} AS place FROM local_authorities) c
