($1::DECIMAL(30, 2) * $2)::HUGEINT
