-- Whether cleaning can read the text $1 in the column named by column_name.
CASE
    WHEN column_name LIKE '%date' THEN ${as_date: $1} IS NOT NULL
    WHEN regexp_matches(column_name, '(year|months|complete)$') THEN ${as_integer: $1} IS NOT NULL
    WHEN regexp_matches(column_name, '^(budget|actual)') THEN ${as_money: $1} IS NOT NULL
    WHEN regexp_matches(column_name, 'variance|backlog') THEN ${as_decimal: $1, 18, 2} IS NOT NULL
    WHEN column_name = 'pct_budget_utilised' THEN ${as_decimal: $1, 10, 1} IS NOT NULL
    WHEN column_name = 'avg_condition_score' THEN ${as_decimal: $1, 21, 8} IS NOT NULL
    ELSE ${as_decimal: $1, 10, 2} IS NOT NULL
END
