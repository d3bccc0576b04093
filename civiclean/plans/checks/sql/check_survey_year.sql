SELECT record_id, council_id, survey_year, survey_date FROM ${typed_roads} WHERE survey_year <> year(survey_date)
