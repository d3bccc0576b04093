SELECT
    * EXCLUDE (s),
    array_to_string(
        [name FOR name IN json_keys(to_json(s.old)) IF (to_json(s.old) -> name) <> (to_json(s) -> name)], ','
    ) AS repaired_columns
FROM ${flagged_from: ${repaired_staging}}
