SELECT agency, count(*) AS posting_count,
       count(*) FILTER (salary_band = 'Entry Level') AS entry_level,
       count(*) FILTER (salary_band = 'Mid Level') AS mid_level,
       count(*) FILTER (salary_band = 'Senior Level') AS senior_level,
       count(*) FILTER (salary_band = 'Director Level') AS director_level,
       count(*) FILTER (salary_band = 'Executive Level') AS executive_level,
       count(*) FILTER (salary_band = 'Unknown') AS unknown_band,
       avg(is_full_time) AS full_time_share
FROM {{prepared postings}}
GROUP BY agency
