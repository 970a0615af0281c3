SELECT job_id, posting_type, posting_updated, salary_mid_annual, business_title, agency,
       job_category, count(*) OVER (PARTITION BY job_id, posting_type) AS source_rows
FROM {{prepared postings}}
WHERE job_id IS NOT NULL AND posting_type IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY job_id, posting_type
    ORDER BY posting_updated DESC NULLS LAST, salary_mid_annual DESC NULLS LAST,
             business_title NULLS LAST, agency NULLS LAST, job_category
) = 1
