WITH busiest AS {{top_categories}}, priced AS {{salary_by_category}}
SELECT * REPLACE (row_number() OVER (ORDER BY priced.rank)::INTEGER AS rank)
FROM priced SEMI JOIN busiest USING (job_category)
