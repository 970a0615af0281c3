WITH priced AS (SELECT *, avg(pay) OVER (PARTITION BY job_category) AS category_mean FROM {{paid}})
SELECT job_category, skill,
       row_number() OVER (PARTITION BY job_category ORDER BY round(avg(pay), 6) DESC, skill)::INTEGER
           AS rank,
       count(*) AS posting_count, avg(pay) AS avg_salary, avg(pay) / max(category_mean) AS pay_ratio
FROM {{listed_skills priced}}
GROUP BY job_category, skill
HAVING count(*) >= 5
QUALIFY rank <= 20
