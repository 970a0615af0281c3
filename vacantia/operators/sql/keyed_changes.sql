SELECT DISTINCT *, change_kind = 'withdraw' AS withdrawn
FROM {{prepared posting_changes}}
WHERE job_id IS NOT NULL AND posting_type IS NOT NULL
