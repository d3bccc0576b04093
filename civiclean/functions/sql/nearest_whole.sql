sign($1) * sign($2) * ((2 * abs($1) + abs($2)) // nullif(2 * abs($2), 0))
