SELECT
    trim(council_id, ' ') AS council_id,
    trim(c.council_name, ' ') AS council_name,
    length(trim(c.council_name, ' '))::INTEGER AS trimmed_length,
    length(rtrim(c.council_name, ' '))::INTEGER AS raw_length,
    raw_length - trimmed_length AS diff
FROM local_authorities c
WHERE regexp_matches(c.council_name, '^ +[^ ]')
