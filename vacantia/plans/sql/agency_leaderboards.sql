SELECT 'best_posting' AS board, rank, agency, salary_mid_annual AS salary, business_title,
       NULL::BIGINT AS posting_count
FROM {{top_posting_per_agency}} WHERE rank <= 15
UNION ALL
SELECT 'recent_mean', rank, agency, avg_salary, NULL, posting_count
FROM {{recent_salary_by_agency}} WHERE rank <= 15
