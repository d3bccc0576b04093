SELECT * EXCLUDE (w) FROM ${spending_from: ${worked_spending}}
