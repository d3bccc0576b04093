WITH followed AS (
    SELECT
        project_type,
        status = 'Completed' AND actual_end_date <= DATE '2025-06-30' AS finished,
        date_diff('month', start_date, if(finished, actual_end_date, DATE '2025-06-30'))::INTEGER AS months
    FROM ${clean_projects}
    WHERE start_date <= DATE '2025-06-30'
        AND abs(planned_duration_months - date_diff('month', start_date, planned_end_date)) <= 1
        AND (status IN ('Ongoing', 'Delayed') OR status = 'Completed' AND actual_end_date >= start_date)
),
steps AS (
    SELECT
        s.project_type, s.months, count(*) AS projects,
        count(*) FILTER (p.months = s.months AND finished) AS completed,
        count(*) FILTER (p.months = s.months AND NOT finished) AS still_running
    FROM (SELECT DISTINCT project_type, months FROM followed) s
    JOIN followed p ON p.project_type IS NOT DISTINCT FROM s.project_type AND p.months >= s.months
    GROUP BY s.project_type, s.months
)
SELECT *, product(1 - completed / projects) OVER (PARTITION BY project_type ORDER BY months) AS unfinished_share
FROM steps
