SELECT column_name, missing_count FROM {{profile_report}}
