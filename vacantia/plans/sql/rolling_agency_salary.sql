WITH dated AS (SELECT agency, posting_date, pay FROM {{paid}} WHERE posting_date IS NOT NULL)
SELECT months.agency, month_end, count(*) AS posting_count, avg(pay) AS avg_salary,
       max(pay) AS max_salary
FROM (SELECT DISTINCT agency, last_day(posting_date) AS month_end FROM dated) months
JOIN dated ON dated.agency IS NOT DISTINCT FROM months.agency
          AND posting_date BETWEEN month_end - 730 AND month_end
GROUP BY months.agency, month_end
