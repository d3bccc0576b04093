SELECT * FROM ${key_outcomes: ${clean_region}, region_id, NULL, true, 0}
