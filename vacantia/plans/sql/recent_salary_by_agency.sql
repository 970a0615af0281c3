SELECT agency, avg(pay) AS avg_salary, count(*) AS posting_count,
       row_number() OVER (ORDER BY round(avg(pay), 6) DESC, agency NULLS LAST)::INTEGER AS rank
FROM (SELECT * FROM {{paid}} QUALIFY posting_date >= max(posting_date) OVER () - 730)
GROUP BY agency
