SELECT degree_level,
       row_number() OVER (ORDER BY list_position(
           ['High School', 'Associate', 'Bachelor', 'Master', 'PhD', 'Unspecified'], degree_level
       ))::INTEGER AS rank,
       avg_salary, posting_count,
       avg_salary - max(avg_salary) FILTER (degree_level = 'Bachelor') OVER () AS premium_over_bachelor
FROM {{salary_by_degree}}
