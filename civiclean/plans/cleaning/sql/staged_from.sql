-- The project table $1, staged, with its raw values.
SELECT
    * REPLACE (
        coalesce(TRY(planned_duration_months + delay_months), actual_duration_months) AS actual_duration_months,
        coalesce(TRY(actual_duration_months - planned_duration_months), delay_months) AS delay_months
    )
FROM (
    SELECT
        * REPLACE (
            ${trimmed: project_id} AS project_id,
            ${trimmed: council_id} AS council_id,
            ${trimmed: council_name} AS council_name,
            ${region_of: region_name} AS region_name,
            ${trimmed: project_type} AS project_type,
            ${trimmed: project_name} AS project_name,
            ${as_date: start_date} AS start_date,
            ${as_date: planned_end_date} AS planned_end_date,
            ${as_date: actual_end_date} AS actual_end_date,
            ${as_money: budget_gbp} AS budget_gbp,
            ${as_money: actual_cost_gbp} AS actual_cost_gbp,
            ${as_decimal: cost_variance_gbp, 18, 2} AS cost_variance_gbp,
            ${as_integer: planned_duration_months} AS planned_duration_months,
            ${as_integer: actual_duration_months} AS actual_duration_months,
            ${as_integer: delay_months} AS delay_months,
            ${trimmed: status} AS status,
            ${trimmed: primary_delay_reason} AS primary_delay_reason,
            ${trimmed: contractor} AS contractor,
            ${trimmed: consultant} AS consultant,
            ${as_integer: pct_complete} AS pct_complete
        ),
        raw
    FROM $1 raw
)
