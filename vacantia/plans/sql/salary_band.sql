SELECT job_id, salary_mid_annual, salary_band FROM {{prepared postings}}
