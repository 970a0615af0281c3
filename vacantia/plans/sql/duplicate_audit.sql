WITH versions AS (SELECT *, count(*) AS copies FROM postings GROUP BY ALL), jobs AS (
    SELECT agency, job_id, sum(copies) AS copies, count(*) AS versions,
           sum(copies * num_positions) AS listed, max(num_positions) AS positions
    FROM {{prepared versions}}
    GROUP BY agency, job_id
)
SELECT agency, sum(copies)::BIGINT AS row_count, sum(versions)::BIGINT AS distinct_rows,
       count(job_id) AS distinct_jobs, coalesce(sum(listed), 0)::BIGINT AS listed_positions,
       coalesce(sum(positions) FILTER (job_id IS NOT NULL), 0)::BIGINT AS distinct_positions
FROM jobs
GROUP BY agency
