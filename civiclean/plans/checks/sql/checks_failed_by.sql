-- The names of the checks that the staged row $1 fails.
concat_ws(
    ',',
    if(start_date > planned_end_date, 'check_date_order', NULL),
    if(status ILIKE 'planning' AND actual_end_date IS NOT NULL, 'check_forbidden_in_status', NULL),
    if(status ILIKE 'planning' AND pct_complete > 0, 'check_progress_in_status', NULL),
    if(pct_complete NOT BETWEEN 0 AND 100, 'check_out_of_range', NULL),
    if(status ILIKE 'completed' AND (actual_end_date IS NULL OR planned_duration_months IS NULL),
        'check_required_in_status', NULL),
    if(${is_listed: $1.council_id}, NULL, 'orphan_rows')
)
