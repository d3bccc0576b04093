SELECT council_id, arg_min(COLUMNS(* EXCLUDE (council_id, raw, place)), place), count(*) AS versions
FROM ${council_versions: local_authorities}
WHERE council_id IS NOT NULL
GROUP BY council_id
