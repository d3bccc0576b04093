SELECT * EXCLUDE (w), w.line_id FROM ${spending_from: ${worked_corrections}}
UNION ALL
SELECT *, NULL FROM ${clean_spending} ANTI JOIN ${worked_corrections} ON trim(spend_id, ' ') = trim(column1, ' ')
