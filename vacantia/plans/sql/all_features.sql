SELECT job_id, salary_annual_from, salary_annual_to, salary_mid_annual, degree_level,
       posting_year, posting_month, posting_quarter, days_since_posted, salary_band, is_full_time
FROM {{prepared postings}}
