-- The built-in function counts bytes, so each character of the two texts is first given a single byte.
list_transform(
    [array_to_string(list_distinct(string_split($1 || $2, '')), '')],
    lambda alphabet: levenshtein(
        translate($1, alphabet, array_to_string([chr(n::INTEGER) FOR n IN range(1, 128)], '')),
        translate($2, alphabet, array_to_string([chr(n::INTEGER) FOR n IN range(1, 128)], ''))
    )
)[1]
