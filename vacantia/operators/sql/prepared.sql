SELECT *,
       year(posting_date)::INTEGER AS posting_year,
       month(posting_date)::INTEGER AS posting_month,
       'Q' || quarter(posting_date) AS posting_quarter,
       (max(posting_date) OVER () - posting_date)::INTEGER AS days_since_posted,
       CASE WHEN salary_mid_annual IS NULL THEN 'Unknown'
            WHEN salary_mid_annual < 40000 THEN 'Entry Level'
            WHEN salary_mid_annual < 70000 THEN 'Mid Level'
            WHEN salary_mid_annual < 100000 THEN 'Senior Level'
            WHEN salary_mid_annual < 150000 THEN 'Director Level'
            ELSE 'Executive Level' END AS salary_band,
       {{full_time full_time_part_time_indicator}} AS is_full_time,
       CASE WHEN salary_mid_annual > 0 THEN salary_mid_annual END AS pay
FROM (
    SELECT * REPLACE (
               {{clean agency}} AS agency,
               {{clean posting_type}} AS posting_type,
               {{clean business_title}} AS business_title,
               {{clean civil_service_title}} AS civil_service_title,
               coalesce({{clean job_category}}, 'Unspecified') AS job_category,
               {{clean salary_frequency}} AS salary_frequency,
               {{clean work_location}} AS work_location,
               {{money salary_range_from}} AS salary_range_from,
               {{money salary_range_to}} AS salary_range_to,
               {{day posting_date}} AS posting_date,
               {{day post_until}} AS post_until,
               {{day posting_updated}} AS posting_updated,
               {{day process_date}} AS process_date
           ),
           {{digits num_of_positions}} AS num_positions,
           {{yearly salary_range_from}} AS salary_annual_from,
           {{yearly salary_range_to}} AS salary_annual_to,
           {{annual_pay}} AS salary_mid_annual,
           {{degree minimum_qual_requirements}} AS degree_level
    FROM $1
)
