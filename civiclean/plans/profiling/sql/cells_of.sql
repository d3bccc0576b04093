-- Every cell of the table $1 as text, and per column one row that is no cell, so that empty tables show too.
SELECT '$1' AS table_name, column_name, value, is_cell
FROM (
    SELECT COLUMNS(*)::VARCHAR, true AS is_cell FROM $1
    UNION ALL BY NAME SELECT false AS is_cell
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_cell))))
