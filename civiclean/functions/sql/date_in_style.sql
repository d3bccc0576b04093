CASE WHEN NOT contains($1, '0000') AND regexp_full_match(trim($1, ' '), CASE '$2'
        WHEN 'iso' THEN '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'
        WHEN 'name_first' THEN '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}'
        WHEN 'day_name' THEN '[0-9]{1,2} [A-Za-z]+ [0-9]{4}'
        ELSE '[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}' END)
    THEN try_strptime(trim($1, ' '), CASE '$2'
        WHEN 'iso' THEN ['%Y-%m-%d']
        WHEN 'day_first' THEN ['%d/%m/%Y', '%d-%m-%Y', '%d.%m.%Y']
        WHEN 'month_first' THEN ['%m/%d/%Y', '%m-%d-%Y', '%m.%d.%Y']
        WHEN 'name_first' THEN ['%b %d, %Y', '%B %d, %Y']
        ELSE ['%d %b %Y', '%d %B %Y'] END)::DATE
END
