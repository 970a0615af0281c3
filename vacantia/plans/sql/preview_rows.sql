SELECT job_id, agency, job_category, salary_range_from, salary_range_to, salary_frequency,
       posting_date
FROM postings
ORDER BY ALL NULLS LAST
LIMIT 5
