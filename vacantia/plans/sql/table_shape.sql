SELECT DISTINCT row_count, column_count FROM {{profile_report}}
