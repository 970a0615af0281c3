SELECT *, unnest(list_distinct({{skill_list preferred_skills}})) AS skill FROM $1
