SELECT ['agency,job_category,posting_year', 'agency,job_category', 'agency,posting_year', 'agency',
        'job_category,posting_year', 'job_category', 'posting_year', 'total'
       ][grouping(agency, job_category, posting_year) + 1] AS grouped_by,
       agency, job_category, posting_year, count(*) AS posting_count,
       coalesce(sum(num_positions), 0)::BIGINT AS total_positions, count(pay) AS valid_pay_rows,
       avg(pay) AS avg_salary, min(pay) AS min_salary, max(pay) AS max_salary
FROM {{prepared postings}}
GROUP BY CUBE (agency, job_category, posting_year)
HAVING count(*) > 0
