SELECT * FROM ${link_audit: infrastructure_spending, local_authorities, council_id}
UNION ALL SELECT * FROM ${link_audit: road_conditions, local_authorities, council_id}
UNION ALL SELECT * FROM ${link_audit: deprivation_score, local_authorities, council_id}
UNION ALL SELECT * FROM ${link_audit: projects_register, local_authorities, council_id}
UNION ALL SELECT * FROM ${link_audit: local_authorities, raw_region, region_id}
