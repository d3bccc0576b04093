WITH updates AS (
    SELECT trim(project_id, ' ') AS project_id, changed_at, update_id, received_at, count(*) AS deliveries
    FROM project_updates
    GROUP BY ALL
)
SELECT
    date_trunc('month', received_at)::DATE AS received_month,
    count(*) AS updates,
    sum(deliveries - 1)::BIGINT AS redeliveries,
    count(*) FILTER (received_at >= changed_at + INTERVAL 1 DAY) AS late,
    max(date_sub('day', changed_at, received_at)) AS most_days_late,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM updates o
        WHERE o.project_id = u.project_id AND o.received_at < u.received_at
            AND (o.changed_at, o.update_id) > (u.changed_at, u.update_id)
    )) AS overtaken
FROM updates u
GROUP BY received_month
