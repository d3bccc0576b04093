SELECT * EXCLUDE (raw) FROM ${staged_from: projects_register}
