SELECT job_id, posting_date, posting_year, posting_month, posting_quarter, days_since_posted
FROM {{prepared postings}}
