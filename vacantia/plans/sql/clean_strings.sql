SELECT job_id,
       {{clean agency}} AS agency,
       {{clean posting_type}} AS posting_type,
       {{clean business_title}} AS business_title,
       {{clean civil_service_title}} AS civil_service_title,
       {{clean job_category}} AS job_category,
       {{clean salary_frequency}} AS salary_frequency,
       {{clean work_location}} AS work_location
FROM postings
