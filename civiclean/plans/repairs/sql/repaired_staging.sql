-- The staged projects with every repair applied, and the row as it was in old.
SELECT
    old.* REPLACE (
        right_id AS council_id,
        coalesce(standard, old.project_type) AS project_type,
        coalesce(if(swapped, ${date_in_style: old.raw.start_date, month_first}, NULL), old.start_date) AS start_date,
        coalesce(if(swapped, ${date_in_style: old.raw.planned_end_date, month_first}, NULL), old.planned_end_date)
            AS planned_end_date,
        coalesce(if(swapped, ${date_in_style: old.raw.actual_end_date, month_first}, NULL), old.actual_end_date)
            AS actual_end_date,
        coalesce(old.budget_gbp, TRY_CAST(old.actual_cost_gbp - old.cost_variance_gbp AS DECIMAL(18, 2)))
            AS budget_gbp,
        coalesce(old.actual_cost_gbp, TRY_CAST(old.budget_gbp + old.cost_variance_gbp AS DECIMAL(18, 2)))
            AS actual_cost_gbp,
        coalesce(old.cost_variance_gbp, TRY_CAST(old.actual_cost_gbp - old.budget_gbp AS DECIMAL(18, 2)))
            AS cost_variance_gbp
    ),
    old
FROM (
    SELECT s AS old, coalesce(listed_id, matched_council_id, s.council_id) AS right_id, standard
    FROM ${staged_from: projects_register} s
    LEFT JOIN ${repair_council_ids} i ON i.table_name = 'projects_register' AND i.council_id = s.council_id
    LEFT JOIN (SELECT DISTINCT council_id, council_name, matched_council_id FROM ${repair_orphan_keys}) n
        ON n.council_id IS NOT DISTINCT FROM s.council_id AND n.council_name = s.council_name
    LEFT JOIN ${standardize_labels} ON column_name = 'project_type' AND spelling = s.project_type
)
LEFT JOIN (SELECT council_id AS right_id, verdict = 'month_first' AS swapped FROM ${date_order_by_council})
    USING (right_id)
