WITH RECURSIVE texts AS (
    SELECT DISTINCT job_id, lower({{clean agency}}) AS agency,
           lower({{clean business_title}}) AS title, lower({{clean division_work_unit}}) AS unit,
           lower({{clean job_description}}) AS description
    FROM postings WHERE job_id IS NOT NULL
), links AS (
    SELECT a.job_id, b.job_id AS other FROM texts a JOIN texts b USING (agency, title, unit)
    UNION
    SELECT a.job_id, b.job_id FROM texts a JOIN texts b USING (agency, description)
    WHERE length(description) >= 100
), reached (job_id, relative) AS (
    SELECT job_id, job_id FROM texts
    UNION
    SELECT reached.job_id, other FROM reached JOIN links ON links.job_id = relative
)
SELECT job_id, min(relative) AS family_id, count(*) AS family_size FROM reached GROUP BY job_id
