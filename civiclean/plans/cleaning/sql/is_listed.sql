coalesce($1 IN (SELECT council_id FROM ${clean_local_authorities}), false)
