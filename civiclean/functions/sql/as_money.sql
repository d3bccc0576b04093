${as_decimal: translate($1,'£,',''), 18, 2}
