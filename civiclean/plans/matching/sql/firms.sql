SELECT ${as_firm_key: contractor} AS firm_key, count(*) AS projects
FROM projects_register
WHERE firm_key IS NOT NULL
GROUP BY firm_key
