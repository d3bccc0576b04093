SELECT
    project_id, start_date, planned_end_date,
    abs(planned_duration_months - date_diff('month', start_date, planned_end_date)) AS duration_diff,
    CASE start_date <= planned_end_date
        WHEN true THEN if(duration_diff <= 1, 'Acceptable', if(duration_diff <= 3, 'Review Recommended', 'Date Error'))
        WHEN false THEN 'Impossible Date'
        ELSE 'Missing Date'
    END AS duration_diff_flag
FROM ${stage_projects}
