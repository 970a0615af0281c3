SELECT column_name, value FROM postings UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
