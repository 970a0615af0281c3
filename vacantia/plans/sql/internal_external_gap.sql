WITH sides AS (
    SELECT [agency, job_id] AS job, posting_type, min(posting_date) AS first_day, max(pay) AS pay
    FROM {{prepared postings}} WHERE job_id IS NOT NULL
    GROUP BY ALL
)
SELECT job[1] AS agency,
       count(*) FILTER (outside.posting_type IS NULL) AS internal_only,
       count(*) FILTER (staff.posting_type IS NULL) AS external_only,
       count(staff.posting_type || outside.posting_type) AS listed_both,
       avg(outside.first_day - staff.first_day) AS avg_lead_days,
       avg(outside.pay / staff.pay) AS avg_pay_ratio
FROM (SELECT * FROM sides WHERE posting_type = 'Internal') staff
FULL JOIN (SELECT * FROM sides WHERE posting_type = 'External') outside USING (job)
GROUP BY 1
