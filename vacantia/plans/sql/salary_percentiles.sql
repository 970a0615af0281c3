SELECT job_category, count(*) AS posting_count,
       quantile_cont(pay, 0.1) AS p10, quantile_cont(pay, 0.25) AS p25,
       quantile_cont(pay, 0.5) AS p50, quantile_cont(pay, 0.75) AS p75,
       quantile_cont(pay, 0.9) AS p90, stddev_samp(pay) AS stddev_salary
FROM {{paid}}
GROUP BY job_category
