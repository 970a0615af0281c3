CASE WHEN $1 IN ('F', 'f') THEN 1 WHEN $1 IN ('P', 'p') THEN 0 END
