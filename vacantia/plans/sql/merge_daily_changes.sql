WITH deciding AS {{latest_changes}}, merged AS (
    SELECT * FROM {{prepared postings}} ANTI JOIN deciding USING (job_id, posting_type)
    UNION ALL BY NAME
    SELECT * FROM deciding WHERE NOT withdrawn
)
SELECT job_id, posting_type, agency, business_title, job_category, salary_mid_annual, salary_band,
       degree_level, posting_date,
       (max(posting_date) OVER () - posting_date)::INTEGER AS days_since_posted, change_id
FROM merged
