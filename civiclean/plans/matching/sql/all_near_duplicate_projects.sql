-- Every true pair. The job may miss a few of them, but must report no other.
WITH named AS (
    SELECT
        project_id, council_id,
        lower(regexp_replace(project_name, ' +', ' ', 'g')) AS name,
        list_distinct([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS grams
    FROM ${stage_projects}
    WHERE project_id IS NOT NULL AND council_id IS NOT NULL AND project_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY council_id, project_name) = 1
)
SELECT
    a.project_id AS project_a, b.project_id AS project_b, a.council_id,
    len(list_intersect(a.grams, b.grams)) / nullif(len(list_distinct(a.grams || b.grams)), 0) AS similarity
FROM named a JOIN named b ON a.council_id = b.council_id AND a.project_id < b.project_id
WHERE similarity >= 0.8
