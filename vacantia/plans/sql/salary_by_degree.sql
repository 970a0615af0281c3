SELECT degree_level, avg(pay) AS avg_salary, count(*) AS posting_count,
       row_number() OVER (ORDER BY round(avg(pay), 6) DESC, degree_level)::INTEGER AS rank
FROM {{paid}}
GROUP BY degree_level
