-- The nine English regions by their names and aliases. An unknown name becomes $2.
coalesce(MAP {
    'east midlands': 'East Midlands',
    'east of england': 'East of England', 'eastern england': 'East of England',
    'london': 'London', 'greater london': 'London',
    'north east': 'North East', 'ne england': 'North East',
    'north west': 'North West', 'nw england': 'North West',
    'south east': 'South East', 'se england': 'South East',
    'south west': 'South West', 'sw england': 'South West',
    'west midlands': 'West Midlands', 'w midlands': 'West Midlands',
    'yorkshire and the humber': 'Yorkshire and The Humber', 'yorkshire & humber': 'Yorkshire and The Humber'
}[lower(trim($1, ' '))], $2)
