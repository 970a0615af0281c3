SELECT job_id, degree_level FROM {{prepared postings}}
