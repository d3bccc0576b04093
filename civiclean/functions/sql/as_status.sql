CASE WHEN lower(trim($1, ' ')) IN ('planning', 'ongoing', 'delayed', 'completed')
    THEN upper(trim($1, ' ')[1]) || lower(trim($1, ' ')[2:])
    ELSE trim($1, ' ')
END
