SELECT 'top_categories' AS chart, rank, 'count' AS series, job_category AS label,
       posting_count::DOUBLE AS value, posting_count::VARCHAR AS bar_text
FROM {{top_categories}}
UNION ALL
SELECT 'salary_of_top_categories', rank, unnest(['min', 'avg', 'max']), job_category,
       unnest([min_salary, avg_salary, max_salary]) / 1000, NULL
FROM {{salary_of_top_categories}}
UNION ALL
SELECT 'degree_ladder', rank, 'avg', degree_level, avg_salary / 1000,
       '$' || round_even(avg_salary / 1000, 0)::BIGINT || 'k'
FROM {{degree_ladder}}
UNION ALL
SELECT 'recent_salary_by_agency', rank, 'avg', agency, avg_salary / 1000, NULL
FROM {{recent_salary_by_agency}} WHERE rank <= 15
UNION ALL
SELECT 'top_paid_skills', rank, 'avg', skill, avg_salary / 1000, NULL FROM {{top_paid_skills}}
