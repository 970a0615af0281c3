SELECT posting_year, count(*) AS row_count, count(pay) AS valid_pay_rows, avg(pay) AS avg_salary,
       min(days_since_posted) AS min_days_since_posted
FROM {{prepared postings}}
GROUP BY posting_year
