SELECT raw.*, place::INTEGER AS rn
FROM ${council_versions: local_authorities} v
QUALIFY count(v.council_id) OVER (PARTITION BY v.council_id) > 1
