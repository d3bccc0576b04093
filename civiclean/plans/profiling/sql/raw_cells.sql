SELECT * FROM ${cells_of: raw_region}
UNION ALL SELECT * FROM ${cells_of: local_authorities}
UNION ALL SELECT * FROM ${cells_of: infrastructure_spending}
UNION ALL SELECT * FROM ${cells_of: road_conditions}
UNION ALL SELECT * FROM ${cells_of: deprivation_score}
UNION ALL SELECT * FROM ${cells_of: projects_register}
