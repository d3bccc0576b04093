SELECT * FROM ${best_councils: local_authorities}
