trim($1, ' ')
