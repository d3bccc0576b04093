CASE WHEN regexp_full_match($1, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') THEN
    TRY_CAST(TRY(round(regexp_replace($1, '(\.[0-9]{9})[0-9]+', '\1')::DECIMAL(38, 9), $3)) AS DECIMAL($2, $3))
END
