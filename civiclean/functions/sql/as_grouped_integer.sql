${as_integer: replace($1,',','')}
