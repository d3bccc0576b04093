WITH planned AS (
    SELECT
        row_number() OVER () AS project, region_name, start_date, planned_duration_months AS months,
        (budget_gbp::DECIMAL(38, 2) * 100)::HUGEINT AS pence
    FROM ${clean_projects}
    WHERE budget_gbp IS NOT NULL AND planned_duration_months > 0
        AND abs(planned_duration_months - date_diff('month', start_date, planned_end_date)) <= 1
)
SELECT
    region_name,
    year(start_date + to_months(elapsed::INTEGER))::INTEGER AS budget_year,
    count(DISTINCT project) AS projects,
    count(*) AS project_months,
    (sum(pence * (elapsed + 1) // months - pence * elapsed // months)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)
        AS budget_gbp
FROM (SELECT *, unnest(range(months)) AS elapsed FROM planned)
GROUP BY region_name, budget_year
