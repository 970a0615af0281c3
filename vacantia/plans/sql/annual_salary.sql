SELECT job_id, salary_range_from, salary_range_to, salary_annual_from, salary_annual_to,
       salary_mid_annual, salary_band
FROM {{prepared postings}}
