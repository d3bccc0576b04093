SELECT * EXCLUDE (raw, place) FROM ${council_versions: $1} WHERE place = 1
