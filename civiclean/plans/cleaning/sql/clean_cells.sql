SELECT * FROM ${cells_of: ${clean_region}}
UNION ALL SELECT * FROM ${cells_of: ${clean_local_authorities}}
UNION ALL SELECT * FROM ${cells_of: ${clean_spending}}
UNION ALL SELECT * FROM ${cells_of: ${clean_road_conditions}}
UNION ALL SELECT * FROM ${cells_of: ${clean_deprivation}}
UNION ALL SELECT * FROM ${cells_of: ${clean_projects}}
