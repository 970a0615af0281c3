SELECT job_id, salary_range_from, salary_range_to FROM {{prepared postings}}
