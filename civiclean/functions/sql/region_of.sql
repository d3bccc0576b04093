${as_region: $1, trim($1,' ')}
