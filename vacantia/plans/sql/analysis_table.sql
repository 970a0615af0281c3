SELECT job_id, agency, posting_type, business_title, job_category, salary_frequency,
       preferred_skills, posting_date, salary_annual_from, salary_annual_to, salary_mid_annual,
       degree_level, posting_year, posting_month, posting_quarter, days_since_posted, salary_band,
       is_full_time
FROM {{paid}}
