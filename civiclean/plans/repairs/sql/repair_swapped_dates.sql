SELECT d.*
FROM ${date_cells} d JOIN ${date_order_by_council} o ON o.council_id = d.council_id
WHERE verdict = 'month_first' AND parsed_date <> repaired_date
