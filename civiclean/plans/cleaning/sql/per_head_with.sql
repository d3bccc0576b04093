-- The spend per head of a row of the workings, for the population $1.
coalesce(per_head, CASE WHEN ${from_units: implied_a, 0.01, 18, 2} IS NOT NULL
    THEN TRY_CAST(${nearest_whole: implied_a, $1::HUGEINT}::DECIMAL(34, 0) * 0.01 AS DECIMAL(10, 2)) END)
