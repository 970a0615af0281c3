SELECT job_category, count(*) AS posting_count,
       row_number() OVER (ORDER BY count(*) DESC, job_category)::INTEGER AS rank
FROM {{prepared postings}}
GROUP BY job_category
QUALIFY rank <= 10
