WITH exported AS (
    SELECT job_category, count(*) AS at_start FROM {{prepared postings}} GROUP BY job_category
), merged AS (
    SELECT job_category, CASE WHEN salary_mid_annual > 0 THEN salary_mid_annual END AS pay
    FROM {{merge_daily_changes}}
)
SELECT job_category, count(*) AS posting_count, count(pay) AS valid_pay_rows, avg(pay) AS avg_salary,
       min(pay) AS min_salary, max(pay) AS max_salary,
       count(*) - coalesce(max(at_start), 0) AS count_change
FROM merged LEFT JOIN exported USING (job_category)
GROUP BY job_category
