SELECT * FROM ${spending_workings: infrastructure_spending}
