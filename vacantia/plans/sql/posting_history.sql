WITH steps AS (
    SELECT *, lead(changed_at) OVER timeline AS next_at, row_number() OVER timeline AS step,
           withdrawn OR coalesce(lag(withdrawn) OVER timeline, true)
               OR business_title IS DISTINCT FROM lag(business_title) OVER timeline
               OR salary_mid_annual IS DISTINCT FROM lag(salary_mid_annual) OVER timeline AS starts
    FROM {{keyed_changes}}
    WINDOW timeline AS (PARTITION BY job_id, posting_type ORDER BY changed_at, change_id)
), runs AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY job_id, posting_type ORDER BY step) AS run
    FROM steps WHERE NOT withdrawn
)
SELECT job_id, posting_type, run::INTEGER AS version_no, business_title, salary_mid_annual,
       min(changed_at) AS valid_from, last(next_at ORDER BY step) AS valid_to,
       count(*) AS change_count
FROM runs
GROUP BY ALL
