coalesce(
    ${date_in_style: $1, iso},
    ${date_in_style: $1, day_first},
    ${date_in_style: $1, month_first},
    ${date_in_style: $1, name_first},
    ${date_in_style: $1, day_name}
)
