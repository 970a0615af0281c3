SELECT job_id, job_category FROM {{prepared postings}}
