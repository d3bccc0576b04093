TRY_CAST($1::DECIMAL(34, 0) * $2 AS DECIMAL($3, $4))
