SELECT * FROM infrastructure_spending QUALIFY count(column1) OVER (PARTITION BY trim(column1, ' ')) > 1
