SELECT skill, avg(pay) AS avg_salary, count(*) AS mention_count,
       row_number() OVER (ORDER BY round(avg(pay), 6) DESC, skill)::INTEGER AS rank
FROM (SELECT pay, unnest({{skill_list preferred_skills}}) AS skill FROM {{paid}})
GROUP BY skill
HAVING count(*) >= 5
QUALIFY rank <= 20
