-- The link from the table $1 to the table $2 by the column $3.
WITH child AS (SELECT trim($3, ' ') AS id FROM $1),
parent AS (SELECT DISTINCT trim($3, ' ') AS id FROM $2 WHERE $3 IS NOT NULL),
orphans AS (SELECT id FROM child ANTI JOIN parent USING (id))
SELECT
    '$1' AS child_table,
    (SELECT count(*) FROM child) AS row_count,
    (SELECT count(*) FROM child WHERE id IS NULL) AS null_keys,
    (SELECT count(id) FROM orphans) AS orphan_rows,
    (SELECT count(DISTINCT id) FROM orphans) AS orphan_keys,
    (SELECT count(*) FROM parent ANTI JOIN child USING (id)) AS childless_parents
