CASE WHEN year(TRY($1 + to_months($2))) BETWEEN 1 AND 9999 THEN TRY($1 + to_months($2))::DATE END
