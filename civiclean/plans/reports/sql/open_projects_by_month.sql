WITH spans AS (
    SELECT
        region_name, budget_gbp,
        date_trunc('month', start_date)::DATE AS opens,
        date_trunc('month', derived_planned_end_date)::DATE AS closes
    FROM ${clean_projects}
    WHERE derived_planned_end_date > start_date
)
SELECT
    region_name, month_start,
    count(*) FILTER (opens = month_start) AS started,
    count(*) FILTER (closes = month_start) AS ended,
    count(*) FILTER (opens <= month_start AND closes > month_start) AS open_projects,
    coalesce(sum(budget_gbp) FILTER (opens <= month_start AND closes > month_start), 0)::DECIMAL(28, 2)
        AS open_budget_gbp
FROM (SELECT DISTINCT region_name, unnest([opens, closes]) AS month_start FROM spans)
JOIN spans USING (region_name)
GROUP BY region_name, month_start
