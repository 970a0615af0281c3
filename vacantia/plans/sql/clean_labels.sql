SELECT job_id, agency, posting_type, business_title, civil_service_title, job_category,
       salary_frequency, work_location
FROM {{prepared postings}}
