WITH implied AS (
    SELECT night, job_id, posting_type, change_id, withdrawn, salary_mid_annual
    FROM {{nights}} JOIN {{keyed_changes}} ON changed_at::DATE <= night
    QUALIFY row_number() OVER (
        PARTITION BY night, job_id, posting_type ORDER BY changed_at DESC, change_id DESC
    ) = 1
), compared AS (
    SELECT night, job_id, posting_type, change_id, withdrawn, count(board.job_id) > 0 AS listed,
           bool_or(salary IS NOT DISTINCT FROM salary_mid_annual) AS agrees
    FROM implied LEFT JOIN {{nightly_listings}} board USING (night, job_id, posting_type)
    GROUP BY ALL
)
SELECT night AS process_date, job_id, posting_type,
       CASE WHEN withdrawn AND listed THEN 'stale' WHEN withdrawn THEN NULL
            WHEN NOT listed THEN 'missing' WHEN NOT agrees THEN 'pay_differs' END AS problem,
       change_id
FROM compared
WHERE problem IS NOT NULL
