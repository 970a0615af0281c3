SELECT job_id, posting_date, post_until, posting_updated, process_date FROM {{prepared postings}}
