SELECT * FROM (
    SELECT DISTINCT {{day process_date}} AS night, job_id, {{clean posting_type}} AS posting_type,
           {{clean agency}} AS agency, {{clean business_title}} AS business_title,
           coalesce({{clean job_category}}, 'Unspecified') AS job_category, {{annual_pay}} AS salary
    FROM posting_snapshots
)
WHERE night IS NOT NULL AND job_id IS NOT NULL AND posting_type IS NOT NULL
