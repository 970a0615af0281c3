SELECT job_id, job_category, salary_mid_annual,
       rank() OVER (PARTITION BY job_category ORDER BY pay DESC) AS category_rank,
       rank() OVER (ORDER BY pay DESC) AS market_rank,
       cume_dist() OVER (ORDER BY pay) AS market_percentile
FROM {{paid}}
