SELECT
    a.firm_key AS key_a, b.firm_key AS key_b, levenshtein(key_a, key_b)::INTEGER AS distance,
    a.projects AS projects_a, b.projects AS projects_b
FROM ${firms} a JOIN ${firms} b ON a.firm_key < b.firm_key AND abs(length(a.firm_key) - length(b.firm_key)) <= 2
WHERE distance <= 2
