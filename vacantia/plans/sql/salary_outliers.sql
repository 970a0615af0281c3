SELECT job_id, agency, civil_service_title, salary_frequency, salary_mid_annual,
       median(pay) OVER title AS title_median,
       CASE WHEN pay > 3 * title_median THEN 'high' WHEN 3 * pay < title_median THEN 'low' END
           AS direction
FROM {{paid}}
WHERE civil_service_title IS NOT NULL
WINDOW title AS (PARTITION BY civil_service_title)
QUALIFY count(*) OVER title >= 5 AND direction IS NOT NULL
