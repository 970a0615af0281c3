WITH contents AS (
    SELECT night, job_id, posting_type, max(salary) AS salary,
           list_sort(list(struct_pack(agency, business_title, job_category, salary))) AS content
    FROM {{nightly_listings}}
    GROUP BY night, job_id, posting_type
), calendar AS {{nights}}, earlier AS (
    SELECT calendar.night, job_id, posting_type, salary, content
    FROM contents JOIN calendar ON contents.night = night_before
)
SELECT night AS process_date, job_id, posting_type,
       CASE WHEN earlier.content IS NULL THEN 'added' WHEN later.content IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       earlier.salary AS old_salary, later.salary AS new_salary
FROM contents later FULL JOIN earlier USING (night, job_id, posting_type)
WHERE later.content IS DISTINCT FROM earlier.content AND night > (SELECT min(night) FROM calendar)
