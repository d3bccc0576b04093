-- The cells that cleaning reads as a number or a date.
SELECT * FROM ${raw_cells}
WHERE table_name IN ('infrastructure_spending', 'road_conditions', 'projects_register')
    AND regexp_matches(column_name, '^pct_|_(year|date|gbp|months|km|score)$')
