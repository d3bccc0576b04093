SELECT *
FROM ${key_outcomes: ${clean_local_authorities}, council_id, region_id, parent_key IN (FROM ${kept_regions}), 0}
