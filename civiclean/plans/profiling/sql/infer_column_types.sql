SELECT
    table_name, column_name,
    ['integer', 'grouped_integer', 'decimal', 'money', 'date', 'text'][choice] AS inferred_type,
    filled,
    accepted[choice] AS readable
FROM (
    SELECT *, if(filled = 0, 6, list_position([100 * n >= 95 * filled FOR n IN accepted], true)) AS choice
    FROM (
        SELECT
            table_name, column_name,
            count(nullif(trim(value, ' '), '')) AS filled,
            [
                count(${as_integer: value}),
                count(${as_grouped_integer: value}),
                count(${as_decimal: value, 18, 2}),
                count(${as_money: value}),
                count(${as_date: value}),
                filled
            ] AS accepted
        FROM ${raw_cells}
        GROUP BY table_name, column_name
    )
)
