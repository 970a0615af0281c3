SELECT job_category, avg(pay) AS avg_salary, min(pay) AS min_salary, max(pay) AS max_salary,
       count(*) AS posting_count,
       row_number() OVER (ORDER BY round(avg(pay), 6) DESC, job_category)::INTEGER AS rank
FROM {{paid}}
GROUP BY job_category
