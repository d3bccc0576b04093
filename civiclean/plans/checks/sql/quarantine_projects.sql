SELECT project_id, council_id, if(failed_checks = '', 'accepted', 'quarantined') AS verdict, failed_checks
FROM (SELECT *, ${checks_failed_by: s} AS failed_checks FROM ${stage_projects} s)
