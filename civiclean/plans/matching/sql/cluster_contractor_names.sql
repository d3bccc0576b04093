WITH RECURSIVE links AS (
    SELECT unnest([key_a, key_b]) AS here, unnest([key_b, key_a]) AS there FROM ${similar_contractor_names}
),
reachable AS (
    SELECT firm_key, firm_key AS member FROM ${firms}
    UNION
    SELECT firm_key, there FROM reachable JOIN links ON here = member
)
SELECT
    f.firm_key, f.projects,
    first(member ORDER BY m.projects DESC, member) AS standard_key,
    count(*) AS cluster_keys
FROM ${firms} f JOIN reachable r ON r.firm_key = f.firm_key JOIN ${firms} m ON m.firm_key = r.member
GROUP BY f.firm_key, f.projects
