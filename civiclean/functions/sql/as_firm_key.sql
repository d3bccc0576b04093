nullif(regexp_replace(
    lower(array_to_string(regexp_extract_all(replace($1, '&', ' and '), '[A-Za-z0-9]+'), ' ')),
    '(^| )(ltd|limited|plc|llp)$', ''), '')
