SELECT
    raw_status,
    ${as_status: raw_status} AS status,
    coalesce(status IN ('Planning', 'Ongoing', 'Delayed', 'Completed'), false) AS known,
    count(*) AS row_count
FROM (SELECT status AS raw_status FROM projects_register)
GROUP BY raw_status
