WITH months AS (
    SELECT job_category, date_trunc('month', posting_date)::DATE AS month_start,
           count(*) AS posting_count, coalesce(sum(num_positions), 0)::BIGINT AS total_positions,
           avg(pay) AS avg_salary
    FROM {{prepared postings}} WHERE posting_date IS NOT NULL
    GROUP BY ALL
)
SELECT months.*, coalesce(earlier.posting_count, 0) AS prior_year_count,
       earlier.avg_salary AS prior_year_salary,
       sum(months.posting_count) OVER (
           PARTITION BY months.job_category, year(months.month_start) ORDER BY months.month_start
       )::BIGINT AS year_to_date_count
FROM months
LEFT JOIN months earlier ON earlier.job_category = months.job_category
                        AND earlier.month_start + INTERVAL 12 MONTH = months.month_start
