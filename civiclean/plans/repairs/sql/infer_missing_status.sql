WITH signs AS (
    SELECT
        project_id, status,
        CASE
            WHEN pct_complete = 0 THEN 'none'
            WHEN pct_complete = 100 THEN 'full'
            WHEN pct_complete > 0 AND pct_complete < 100 THEN 'some'
            ELSE 'unknown'
        END AS progress,
        actual_end_date IS NOT NULL AS has_ended,
        (delay_months > 0) IS TRUE AS is_late
    FROM ${clean_projects}
),
majorities AS (
    SELECT
        progress, has_ended, is_late, status AS proposed_status,
        (sum(count(*)) OVER alike)::BIGINT AS peers, count(*) AS votes
    FROM signs
    WHERE status IN ('Planning', 'Ongoing', 'Delayed', 'Completed')
    GROUP BY progress, has_ended, is_late, status
    WINDOW alike AS (PARTITION BY progress, has_ended, is_late)
    QUALIFY row_number() OVER (alike ORDER BY count(*) DESC, status) = 1
)
SELECT
    project_id, progress, has_ended, is_late,
    proposed_status, coalesce(peers, 0) AS peers, votes / peers AS agreement
FROM signs LEFT JOIN majorities USING (progress, has_ended, is_late)
WHERE coalesce(status, '') = ''
