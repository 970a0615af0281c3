SELECT column_name, distinct_count FROM {{profile_report}} WHERE distinct_count IS NOT NULL
