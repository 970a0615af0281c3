SELECT count(*) AS row_count, 29 AS column_count FROM {{curated_table}}
