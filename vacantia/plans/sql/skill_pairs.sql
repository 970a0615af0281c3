WITH numbered AS (
    SELECT row_number() OVER () AS row_no, preferred_skills, pay FROM {{prepared postings}}
), listed AS MATERIALIZED (
    SELECT row_no, skill, pay, count(*) OVER (PARTITION BY skill) AS n FROM {{listed_skills numbered}}
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS pair_count,
       count(*) * (SELECT count(DISTINCT row_no) FROM listed) / (a.n * b.n) AS lift,
       avg(a.pay) AS avg_salary
FROM listed a JOIN listed b ON a.row_no = b.row_no AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.n, b.n
HAVING count(*) >= 5
